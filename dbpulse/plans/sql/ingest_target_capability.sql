-- Per settings snapshot: instrumentation consumers, collection mode and slow-log setup.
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
SELECT target_id, collect_time, performance_schema_yn, ps_statements_digest_yn, ps_statements_current_yn, ps_waits_yn,
       ps_io_yn,
       CASE WHEN performance_schema_yn = 'Y' AND ps_statements_digest_yn = 'Y' AND ps_statements_current_yn = 'Y'
            THEN 'Y' ELSE 'N' END AS digest_capable_yn,
       CASE WHEN performance_schema_yn = 'Y' THEN 'ENHANCED' ELSE 'BASIC' END AS collection_mode,
       slow_log_enabled_yn, slow_log_output, slow_log_table_yn, slow_log_query_time, server_version
FROM cap
