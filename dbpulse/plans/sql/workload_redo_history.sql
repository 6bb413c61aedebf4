-- Workload and redo counters of every status snapshot, with the redo rate since the snapshot before.
WITH v AS (
    SELECT target_id, collect_time, upper(variable_name) AS name,
           CASE WHEN regexp_matches(variable_value, '^-?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(variable_value AS DECIMAL(38, 6)) END AS x
    FROM status_counters
), wide AS (
    SELECT target_id, collect_time,
           max(x) FILTER (WHERE name = 'QUERIES') AS execute_cnt, max(x) FILTER (WHERE name = 'QUESTIONS') AS user_calls,
           max(x) FILTER (WHERE name = 'COM_COMMIT') AS user_commit, max(x) FILTER (WHERE name = 'COM_ROLLBACK') AS user_rollback,
           max(x) FILTER (WHERE name = 'INNODB_BUFFER_POOL_READS') AS phys_read,
           max(x) FILTER (WHERE name = 'INNODB_BUFFER_POOL_READ_REQUESTS') AS logical_read,
           max(x) FILTER (WHERE name = 'INNODB_OS_LOG_WRITTEN') AS redo, max(x) FILTER (WHERE name = 'INNODB_LOG_WAITS') AS waits
    FROM v GROUP BY ALL
), steps AS (
    SELECT *, lag(redo) OVER w AS before, (epoch_us(collect_time) - epoch_us(lag(collect_time) OVER w)) / 1e6 AS sec
    FROM wide WINDOW w AS (PARTITION BY target_id ORDER BY collect_time)
)
SELECT target_id, collect_time, execute_cnt, user_calls, user_commit, user_rollback, phys_read, logical_read,
       coalesce(redo, 0) AS redo_size_bytes, coalesce(waits, 0) AS redo_log_waits,
       CASE WHEN sec <= 15 AND redo IS NOT NULL AND before IS NOT NULL
            THEN round(greatest(redo - before, 0)::DOUBLE / 1048576 / sec, 3) END AS redo_mb_per_sec
FROM steps
