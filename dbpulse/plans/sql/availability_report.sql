WITH cards AS (
  SELECT DISTINCT target_id, epoch_us(collect_time) / 1e6 AS t, epoch_us(collect_time) / 1e6 - uptime_sec AS started FROM instance_history WHERE uptime_sec >= 0
), down AS (
  SELECT target_id, prev, started FROM (SELECT *, lag(t) OVER (PARTITION BY target_id ORDER BY t) AS prev FROM cards) WHERE started > prev
), days AS (
  SELECT target_id, since, until, unnest(range(floor(since / 86400)::BIGINT, floor(until / 86400)::BIGINT + 1)) AS d FROM (SELECT target_id, min(t) AS since, max(t) AS until FROM cards GROUP BY 1)
), sums AS (
  SELECT target_id, d, least(any_value(until), (d + 1) * 86400) - greatest(any_value(since), d * 86400) AS observed_sec,
         coalesce(sum(greatest(least(started, (d + 1) * 86400) - greatest(prev, d * 86400), 0)) FILTER (prev IS NOT NULL), 0) AS down_sec,
         count(*) FILTER (started >= d * 86400 AND started < (d + 1) * 86400) AS restarts
  FROM days LEFT JOIN down USING (target_id) GROUP BY target_id, d
)
SELECT target_id, DATE '1970-01-01' + d::INTEGER AS day, observed_sec, down_sec, restarts, 100 * (1 - down_sec / nullif(observed_sec, 0)) AS availability_pct FROM sums
