-- Every setting change per target within 30 days: value differs from the previous snapshot's value, NULL-safe.
WITH v AS (
    SELECT target_id, collect_time, name AS variable_name, value AS variable_value,
           max(collect_time) OVER (PARTITION BY target_id) AS newest
    FROM setting_snapshots WHERE scope = 'variable'
), w AS (
    SELECT *, lag(collect_time) OVER p AS prev_collect_time, lag(variable_value) OVER p AS prev_value
    FROM v WHERE collect_time >= newest - INTERVAL 30 DAY
    WINDOW p AS (PARTITION BY target_id, variable_name ORDER BY collect_time)
)
SELECT target_id, variable_name, collect_time, prev_collect_time, prev_value, variable_value
FROM w WHERE prev_collect_time IS NOT NULL AND prev_value IS NOT NULL AND variable_value IS DISTINCT FROM prev_value
