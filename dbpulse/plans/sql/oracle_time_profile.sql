WITH vals AS (
  SELECT DISTINCT target_id, collect_time, source, name, value, CASE WHEN source = 'TIME_MODEL' THEN 'CPU' ELSE wait_class END AS time_class
  FROM oracle_system_stats WHERE (source = 'TIME_MODEL' AND name = 'DB CPU') OR (source = 'WAIT_EVENT' AND wait_class IS NOT NULL AND wait_class <> 'Idle')
), deltas AS (
  SELECT *, greatest(value - lag(value) OVER w, 0) AS d, epoch_us(collect_time) - epoch_us(lag(collect_time) OVER w) AS gap
  FROM vals WINDOW w AS (PARTITION BY target_id, source, name ORDER BY collect_time)
), events AS (
  SELECT target_id, date_trunc('hour', collect_time) AS hour, time_class, name, sum(d) AS us FROM deltas WHERE gap <= 1800000000 GROUP BY ALL
)
SELECT target_id, hour, time_class, sum(us) / 1e6 AS seconds,
       100 * sum(us) / nullif(sum(sum(us)) OVER (PARTITION BY target_id, hour), 0) AS share_pct, first(name ORDER BY us DESC, name) AS top_event
FROM events GROUP BY target_id, hour, time_class
