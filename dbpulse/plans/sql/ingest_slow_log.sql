-- Overlapping slow-log re-reads loaded into one event table, each entry once from its earliest batch.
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
SELECT target_id, start_time, sql_hash, user_host, query_time_ms, lock_time_ms, rows_sent, rows_examined, db_name, sql_text, collect_time FROM ev
