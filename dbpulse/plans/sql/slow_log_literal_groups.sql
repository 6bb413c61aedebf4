-- Per target: statements differing only in literal values, grouped by their literal-free signature.
WITH e AS (
    SELECT target_id, start_time, sha256(sql_text) AS sql_hash,
           nullif(regexp_replace(user_host, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS user_host,
           round(query_time * 1000, 3) AS query_time_ms, round(lock_time * 1000, 3) AS lock_time_ms,
           rows_sent, rows_examined,
           nullif(regexp_replace(db_name, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS db_name,
           nullif(regexp_replace(sql_text, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS sql_text,
           collect_time
    FROM slow_log
), ev AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY target_id, start_time, sql_hash ORDER BY collect_time) AS rn FROM e)
    WHERE rn = 1
)
, sig AS (
    SELECT DISTINCT target_id, sql_text,
           regexp_replace(regexp_replace(sql_text, '''([^'']|'''')*''', '?', 'g'),
                          '(^|[^[:alpha:]0-9_])[0-9]+([^[:alpha:]0-9_]|$)', '\1?\2', 'g') AS signature
    FROM ev WHERE sql_text IS NOT NULL
), g AS (SELECT target_id, signature, count(*) AS n FROM sig GROUP BY ALL)
SELECT target_id, CAST(sum(n) AS BIGINT) AS total_sql_cnt,
       CAST(coalesce(sum(n) FILTER (WHERE n >= 2), 0) AS BIGINT) AS literal_sql_cnt,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS literal_group_cnt,
       CAST(coalesce(max(n) FILTER (WHERE n >= 2), 0) AS BIGINT) AS max_duplicate_in_group
FROM g GROUP BY target_id
