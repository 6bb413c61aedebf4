-- RUN or SKIP per target and collection module from the newest capability at a given time.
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
, ref AS (SELECT max(collect_time) AS as_of FROM collector_health
), latest AS (
    SELECT * FROM (SELECT cap.*, row_number() OVER (PARTITION BY target_id ORDER BY collect_time DESC) AS rn
                   FROM cap, ref WHERE collect_time <= as_of) WHERE rn = 1
), modules AS (SELECT DISTINCT upper(module_name) AS module_name FROM collector_health
), targets AS (SELECT target_id FROM setting_snapshots UNION SELECT target_id FROM collector_health)
SELECT t.target_id, m.module_name,
       CASE WHEN l.target_id IS NULL THEN 'RUN'
            WHEN m.module_name IN ('ACTIVE_SESSION', 'SQL_DIGEST', 'INDEX_IO', 'TABLE_LOCK', 'FILE_IO', 'SQL_TEXT')
                 AND l.performance_schema_yn <> 'Y' THEN 'SKIP'
            WHEN m.module_name = 'SLOW_LOG' AND NOT (l.slow_log_enabled_yn = 'Y' AND l.slow_log_table_yn = 'Y') THEN 'SKIP'
            ELSE 'RUN' END AS decision
FROM targets t CROSS JOIN modules m LEFT JOIN latest l ON l.target_id = t.target_id
