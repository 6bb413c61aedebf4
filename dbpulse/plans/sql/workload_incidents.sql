WITH cards AS (
  SELECT target_id, collect_time, max(queries_cum) AS q FROM instance_history WHERE queries_cum IS NOT NULL GROUP BY ALL
), pairs AS (
  SELECT target_id, collect_time, greatest(q - lag(q) OVER w, 0) AS d, epoch_us(collect_time) / 1e6 - epoch_us(lag(collect_time) OVER w) / 1e6 AS s
  FROM cards WINDOW w AS (PARTITION BY target_id ORDER BY collect_time)
), rates AS (
  SELECT target_id, date_trunc('hour', collect_time) AS h, sum(d) / sum(s) AS qps FROM pairs WHERE s <= 1800 GROUP BY ALL
), closed AS (
  SELECT r.* FROM rates r JOIN (SELECT target_id, max(date_trunc('hour', collect_time)) AS n FROM cards GROUP BY 1) USING (target_id) WHERE h < n
), rated AS (
  SELECT a.target_id, a.h, a.qps / median(b.qps) AS ratio
  FROM closed a JOIN closed b ON a.target_id = b.target_id AND b.h < a.h AND b.h >= a.h - INTERVAL 7 DAY AND (epoch(a.h) - epoch(b.h)) % 86400 = 0
  GROUP BY a.target_id, a.h, a.qps HAVING count(*) >= 3 AND median(b.qps) > 0
), kinds AS (
  SELECT *, CASE WHEN ratio >= 2 THEN 'HIGH' WHEN ratio <= 0.5 THEN 'LOW' END AS kind FROM rated WHERE ratio >= 2 OR ratio <= 0.5
), spells AS (
  SELECT *, h - INTERVAL 1 HOUR * row_number() OVER (PARTITION BY target_id, kind ORDER BY h) AS spell FROM kinds
)
SELECT target_id, kind, min(h) AS start_hour, count(*) AS hours, CASE WHEN kind = 'HIGH' THEN max(ratio) ELSE min(ratio) END AS extreme_ratio
FROM spells GROUP BY target_id, kind, spell
