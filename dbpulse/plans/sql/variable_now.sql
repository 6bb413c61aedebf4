-- Twenty key server settings from each target's newest settings snapshot, with data age.
WITH v AS (
    SELECT target_id, collect_time, name AS variable_name, value AS variable_value,
           CASE WHEN regexp_matches(value, '^-?[0-9]+(\.[0-9]+)?$') THEN 'Y' ELSE 'N' END AS is_numeric_yn,
           max(collect_time) OVER (PARTITION BY target_id) AS newest
    FROM setting_snapshots WHERE scope = 'variable'
), ref AS (SELECT max(collect_time) AS as_of FROM setting_snapshots)
SELECT target_id, variable_name, variable_value, is_numeric_yn,
       CAST(round((epoch_us(as_of) - epoch_us(collect_time)) / 1e6) AS BIGINT) AS data_age_sec
FROM v, ref
WHERE collect_time = newest AND lower(variable_name) IN (
    'version', 'max_connections', 'innodb_buffer_pool_size', 'innodb_log_file_size', 'innodb_flush_log_at_trx_commit',
    'sync_binlog', 'innodb_flush_method', 'innodb_io_capacity', 'innodb_read_io_threads', 'innodb_write_io_threads',
    'max_allowed_packet', 'wait_timeout', 'interactive_timeout', 'table_open_cache', 'thread_cache_size',
    'tmp_table_size', 'max_heap_table_size', 'slow_query_log', 'long_query_time', 'performance_schema')
