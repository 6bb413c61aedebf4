-- Per target, the newest 100 slow statements started in the last hour, with display text and badges.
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
, ref AS (SELECT max(start_time) AS as_of FROM slow_log
), r AS (
    SELECT ev.*, row_number() OVER (PARTITION BY target_id ORDER BY start_time DESC, sql_hash) AS rn
    FROM ev, ref WHERE start_time >= as_of - INTERVAL 60 MINUTE
)
SELECT target_id, start_time, sql_hash, user_host, db_name, query_time_ms, rows_examined,
       substring(sql_text, 1, 500) AS sql_text_display, CAST(length(sql_text) AS BIGINT) AS sql_text_len,
       CASE WHEN query_time_ms >= 10000 THEN 'crit' WHEN query_time_ms >= 3000 THEN 'warn' ELSE 'ok' END
         AS query_time_status,
       CASE WHEN rows_examined >= 1000000 THEN 'warn' ELSE 'ok' END AS rows_examined_status
FROM r WHERE rn <= 100
