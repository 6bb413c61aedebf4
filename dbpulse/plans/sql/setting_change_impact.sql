WITH drift AS (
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
), deltas AS (
  SELECT target_id, schema_name, digest, collect_time, lag(collect_time) OVER w AS prev,
         greatest(count_star_cum - lag(count_star_cum) OVER w, 0) AS n, greatest(sum_timer_wait_ps_cum - lag(sum_timer_wait_ps_cum) OVER w, 0) AS t
  FROM (SELECT DISTINCT target_id, schema_name, digest, collect_time, count_star_cum, sum_timer_wait_ps_cum FROM digest_history WHERE digest IS NOT NULL)
  WINDOW w AS (PARTITION BY target_id, schema_name, digest ORDER BY collect_time)
), sums AS (
  SELECT c.target_id, c.variable_name, c.collect_time, d.schema_name, d.digest,
         sum(n) FILTER (d.collect_time <= c.prev_collect_time) AS n0, sum(n) FILTER (d.prev >= c.collect_time) AS n1,
         sum(t) FILTER (d.collect_time <= c.prev_collect_time) AS t0, sum(t) FILTER (d.prev >= c.collect_time) AS t1
  FROM drift c JOIN deltas d ON c.target_id = d.target_id AND epoch_us(d.collect_time) - epoch_us(d.prev) <= 1800000000
   AND ((d.prev >= c.prev_collect_time - INTERVAL 6 HOUR AND d.collect_time <= c.prev_collect_time)
     OR (d.prev >= c.collect_time AND d.collect_time <= c.collect_time + INTERVAL 6 HOUR))
  GROUP BY ALL
), compared AS (
  SELECT target_id, variable_name, collect_time, count(*) AS n, sum(t1)::DOUBLE / nullif(sum(n1::DOUBLE * t0 / n0), 0) AS latency_ratio
  FROM sums WHERE n0 > 0 AND n1 > 0 GROUP BY ALL
)
SELECT target_id, variable_name, collect_time, prev_value, variable_value, coalesce(n, 0) AS statements_compared, latency_ratio,
       count(*) OVER (PARTITION BY target_id, collect_time) - 1 AS other_changes
FROM drift LEFT JOIN compared USING (target_id, variable_name, collect_time)
