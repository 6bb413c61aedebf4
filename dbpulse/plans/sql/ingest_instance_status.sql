-- One wide instance card per status snapshot: pivoted status values, settings in force, usage ratios.
WITH snaps AS (
    SELECT target_id, collect_time,
           max(CASE WHEN regexp_matches(variable_value, '^-?[0-9]+$') THEN TRY_CAST(variable_value AS BIGINT) END)
             FILTER (WHERE upper(variable_name) = 'UPTIME') AS uptime_sec,
           max(CASE WHEN regexp_matches(variable_value, '^-?[0-9]+$') THEN TRY_CAST(variable_value AS BIGINT) END)
             FILTER (WHERE upper(variable_name) = 'THREADS_CONNECTED') AS threads_connected,
           max(CASE WHEN regexp_matches(variable_value, '^-?[0-9]+$') THEN TRY_CAST(variable_value AS BIGINT) END)
             FILTER (WHERE upper(variable_name) = 'THREADS_RUNNING') AS threads_running,
           max(CASE WHEN regexp_matches(variable_value, '^-?[0-9]+$') THEN TRY_CAST(variable_value AS BIGINT) END)
             FILTER (WHERE upper(variable_name) = 'MAX_USED_CONNECTIONS') AS max_used_connections,
           max(CASE WHEN regexp_matches(variable_value, '^-?[0-9]+$') THEN TRY_CAST(variable_value AS DECIMAL(20, 0)) END)
             FILTER (WHERE upper(variable_name) = 'CONNECTIONS') AS connections_cum,
           max(CASE WHEN regexp_matches(variable_value, '^-?[0-9]+$') THEN TRY_CAST(variable_value AS DECIMAL(20, 0)) END)
             FILTER (WHERE upper(variable_name) = 'QUESTIONS') AS questions_cum,
           max(CASE WHEN regexp_matches(variable_value, '^-?[0-9]+$') THEN TRY_CAST(variable_value AS DECIMAL(20, 0)) END)
             FILTER (WHERE upper(variable_name) = 'QUERIES') AS queries_cum,
           max(CASE WHEN regexp_matches(variable_value, '^-?[0-9]+$') THEN TRY_CAST(variable_value AS DECIMAL(20, 0)) END)
             FILTER (WHERE upper(variable_name) = 'SLOW_QUERIES') AS slow_queries_cum,
           max(CASE WHEN regexp_matches(variable_value, '^-?[0-9]+$') THEN TRY_CAST(variable_value AS DECIMAL(20, 0)) END)
             FILTER (WHERE upper(variable_name) = 'BYTES_SENT') AS bytes_sent_cum
    FROM status_counters GROUP BY target_id, collect_time
), sv AS (
    SELECT target_id, collect_time, lower(name) AS name, value FROM setting_snapshots WHERE scope = 'variable'
), card AS (
    SELECT s.*,
           (SELECT v.value FROM sv v WHERE v.target_id = s.target_id AND v.name = 'hostname'
              AND v.collect_time <= s.collect_time ORDER BY v.collect_time DESC LIMIT 1) AS host_name,
           (SELECT v.value FROM sv v WHERE v.target_id = s.target_id AND v.name = 'version'
              AND v.collect_time <= s.collect_time ORDER BY v.collect_time DESC LIMIT 1) AS version,
           (SELECT TRY_CAST(v.value AS BIGINT) FROM sv v WHERE v.target_id = s.target_id AND v.name = 'max_connections'
              AND v.collect_time <= s.collect_time ORDER BY v.collect_time DESC LIMIT 1) AS max_connections,
           (SELECT CASE WHEN upper(v.value) IN ('ON', '1') THEN 'Y' ELSE 'N' END FROM sv v
            WHERE v.target_id = s.target_id AND v.name = 'read_only'
              AND v.collect_time <= s.collect_time ORDER BY v.collect_time DESC LIMIT 1) AS read_only_yn,
           (SELECT CASE WHEN upper(v.value) IN ('ON', '1') THEN 'Y' ELSE 'N' END FROM sv v
            WHERE v.target_id = s.target_id AND v.name = 'performance_schema'
              AND v.collect_time <= s.collect_time ORDER BY v.collect_time DESC LIMIT 1) AS performance_schema_yn
    FROM snaps s
), inst AS (
    SELECT target_id, collect_time, host_name, version, read_only_yn, performance_schema_yn, max_connections, uptime_sec,
           round(uptime_sec / 86400.0, 2) AS uptime_days, threads_connected, threads_running, max_used_connections,
           round(100.0 * threads_connected / nullif(max_connections, 0), 2) AS connection_usage_pct,
           round(100.0 * max_used_connections / nullif(max_connections, 0), 2) AS max_used_conn_pct,
           connections_cum, questions_cum, queries_cum, slow_queries_cum, bytes_sent_cum
    FROM card
)
SELECT * FROM inst
