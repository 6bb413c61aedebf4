-- One row per target explaining whether slow statements can be collected, with the last hour's count.
WITH cap AS (
    SELECT target_id, collect_time,
           CASE WHEN upper(max(value) FILTER (WHERE scope = 'variable' AND lower(name) = 'performance_schema')) IN ('ON', '1')
                THEN 'Y' ELSE 'N' END AS performance_schema_yn,
           CASE WHEN bool_or(scope = 'consumer' AND lower(name) = 'statements_digest' AND upper(value) = 'YES')
                THEN 'Y' ELSE 'N' END AS ps_statements_digest_yn,
           CASE WHEN bool_or(scope = 'consumer' AND lower(name) = 'events_statements_current' AND upper(value) = 'YES')
                THEN 'Y' ELSE 'N' END AS ps_statements_current_yn,
           CASE WHEN bool_or(scope = 'consumer' AND lower(name) = 'events_waits_current' AND upper(value) = 'YES')
                THEN 'Y' ELSE 'N' END AS ps_waits_yn,
           CASE WHEN bool_or(scope = 'consumer' AND lower(name) = 'events_stages_current' AND upper(value) = 'YES')
                THEN 'Y' ELSE 'N' END AS ps_io_yn,
           CASE WHEN upper(max(value) FILTER (WHERE scope = 'variable' AND lower(name) = 'slow_query_log')) IN ('ON', '1')
                THEN 'Y' ELSE 'N' END AS slow_log_enabled_yn,
           max(value) FILTER (WHERE scope = 'variable' AND lower(name) = 'log_output') AS slow_log_output,
           CASE WHEN upper(max(value) FILTER (WHERE scope = 'variable' AND lower(name) = 'log_output')) LIKE '%TABLE%'
                THEN 'Y' ELSE 'N' END AS slow_log_table_yn,
           max(CASE WHEN regexp_matches(value, '^-?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(value AS DECIMAL(38, 6)) END)
             FILTER (WHERE scope = 'variable' AND lower(name) = 'long_query_time') AS slow_log_query_time,
           max(value) FILTER (WHERE scope = 'variable' AND lower(name) = 'version') AS server_version
    FROM setting_snapshots GROUP BY target_id, collect_time
)
, capx AS (SELECT * FROM cap)
, e AS (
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
, latest AS (
    SELECT * FROM (SELECT capx.*, row_number() OVER (PARTITION BY target_id ORDER BY collect_time DESC) AS rn FROM capx)
    WHERE rn = 1
), ref AS (SELECT max(start_time) AS as_of FROM slow_log
), recent AS (
    SELECT target_id, count(*) AS n FROM ev, ref WHERE start_time >= as_of - INTERVAL 60 MINUTE GROUP BY target_id
), targets AS (SELECT DISTINCT target_id FROM status_counters)
SELECT t.target_id, l.slow_log_enabled_yn, l.slow_log_output, l.slow_log_table_yn, l.slow_log_query_time,
       CAST(coalesce(r.n, 0) AS BIGINT) AS recent_slow_count,
       CASE WHEN coalesce(l.slow_log_table_yn, 'N') = 'N' THEN 'NOT_SUPPORTED'
            WHEN coalesce(l.slow_log_enabled_yn, 'N') = 'N' THEN 'SLOW_LOG_OFF'
            WHEN upper(coalesce(l.slow_log_output, '')) NOT LIKE '%TABLE%' THEN 'TABLE_NOT_SET'
            ELSE 'OK' END AS slow_sql_status
FROM targets t LEFT JOIN latest l ON l.target_id = t.target_id LEFT JOIN recent r ON r.target_id = t.target_id
