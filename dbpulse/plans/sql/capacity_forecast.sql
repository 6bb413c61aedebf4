-- Days until connections and buffer-pool pages reach their limit, from the daily peaks of the last week.
WITH r AS (
    SELECT target_id, collect_time, 'CONNECTIONS' AS resource, threads_connected AS used, max_connections AS lim FROM instance_history
    UNION ALL
    SELECT target_id, collect_time, 'BUFFER_POOL_PAGES', pool_pages_total - pool_pages_free, pool_pages_total FROM instance_history
), d AS (
    SELECT *, date_diff('day', (max(collect_time) OVER (PARTITION BY target_id))::DATE, collect_time::DATE) + 1 AS x FROM r
), limits AS (
    SELECT target_id, resource, max_by(lim, collect_time) FILTER (WHERE lim IS NOT NULL) AS current_limit FROM d GROUP BY ALL
), peaks AS (
    SELECT target_id, resource, x, max(used) AS y FROM d WHERE x BETWEEN -6 AND 0 AND used IS NOT NULL GROUP BY ALL
), line AS (
    SELECT target_id, resource, count(*) AS days_seen, max(y) AS week_peak,
           CASE WHEN count(*) > 1 THEN CASE WHEN min(y) = max(y) THEN 0 ELSE regr_slope(y, x) END END AS b,
           CASE WHEN count(*) > 1 THEN CASE WHEN min(y) = max(y) THEN max(y) ELSE regr_intercept(y, x) END END AS a
    FROM peaks GROUP BY ALL
)
SELECT l.target_id, l.resource, current_limit, coalesce(days_seen, 0) AS days_seen, week_peak, b AS growth_per_day,
       CASE WHEN current_limit IS NULL OR week_peak IS NULL THEN NULL
            WHEN week_peak >= current_limit OR a >= current_limit THEN 0
            WHEN b > 0 THEN (current_limit - a) / b END AS days_to_limit
FROM limits l LEFT JOIN line p ON p.target_id = l.target_id AND p.resource = l.resource
