-- Statement-text dimension after applying every batch in time order; a match overwrites every column.
WITH rows AS (
    SELECT target_id,
           nullif(regexp_replace(CASE WHEN schema_name IS NULL OR schema_name = '' THEN '(global)' ELSE schema_name END,
                                 '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS schema_name,
           nullif(regexp_replace(digest, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS digest,
           nullif(regexp_replace(digest_text, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS digest_text,
           sha256(coalesce(digest_text, '')) AS digest_text_hash,
           first_seen, last_seen, collect_time
    FROM digest_texts WHERE digest IS NOT NULL
), typed AS (
    SELECT *, CASE
             WHEN upper(digest_text) LIKE 'SELECT%' THEN 'SELECT' WHEN upper(digest_text) LIKE 'INSERT%' THEN 'INSERT'
             WHEN upper(digest_text) LIKE 'UPDATE%' THEN 'UPDATE' WHEN upper(digest_text) LIKE 'DELETE%' THEN 'DELETE'
             WHEN upper(digest_text) LIKE 'CALL%' THEN 'CALL' WHEN upper(digest_text) LIKE 'REPLACE%' THEN 'REPLACE'
             ELSE 'ETC' END AS sql_type
    FROM rows
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY target_id, schema_name, digest
                                 ORDER BY collect_time DESC, last_seen DESC) AS rn
    FROM typed
)
SELECT target_id, schema_name, digest, digest_text, digest_text_hash, sql_type, first_seen, last_seen
FROM ranked WHERE rn = 1
