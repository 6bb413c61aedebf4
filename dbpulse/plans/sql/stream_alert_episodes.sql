WITH snaps AS (
  SELECT target_id, collect_time,
         max(CASE WHEN lower(variable_name) = 'threads_running' THEN v END) AS threads,
         max(CASE WHEN lower(variable_name) = 'innodb_row_lock_current_waits' THEN v END) AS waits
  FROM (SELECT *, CASE WHEN regexp_full_match(variable_value, '-?[0-9]+(\.[0-9]+)?') AND lower(variable_name) IN ('threads_running', 'innodb_row_lock_current_waits')
                       THEN variable_value::DECIMAL(38,6) END AS v FROM status_counters)
  GROUP BY ALL
), levels AS (
  SELECT *, CASE WHEN threads >= 50 OR waits >= 10 THEN 2 WHEN threads >= 30 THEN 1 ELSE 0 END AS level FROM snaps
), marked AS (
  SELECT *, CASE WHEN lag(level) OVER w > 0 AND epoch_us(collect_time) - epoch_us(lag(collect_time) OVER w) <= 15000000 THEN 0 ELSE 1 END AS first
  FROM levels WINDOW w AS (PARTITION BY target_id ORDER BY collect_time)
), runs AS (
  SELECT *, sum(first) OVER (PARTITION BY target_id ORDER BY collect_time) AS run FROM marked WHERE level > 0
)
SELECT target_id, min(collect_time) AS start_time, max(collect_time) AS end_time, count(*) AS snapshots,
       CASE max(level) WHEN 2 THEN 'CRITICAL' ELSE 'WARNING' END AS highest_level,
       max(threads)::DECIMAL(38,6) AS peak_threads_running, max(waits)::DECIMAL(38,6) AS peak_lock_waits
FROM runs GROUP BY target_id, run
