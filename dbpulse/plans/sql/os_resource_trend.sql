-- Per target, last hour of host CPU and memory averages aligned to 5-second buckets.
WITH ref AS (SELECT max(collect_time) AS as_of FROM host_samples
), r AS (
    SELECT h.*, date_trunc('minute', collect_time) AS m,
           round((epoch_us(collect_time) - epoch_us(date_trunc('minute', collect_time))) / 1e6) AS s
    FROM host_samples h, ref WHERE collect_time >= as_of - INTERVAL 60 MINUTE
), b AS (SELECT *, m + to_seconds(CAST(5 * floor(s / 5) AS BIGINT)) AS bucket_time FROM r
), cpu AS (
    SELECT target_id, bucket_time, avg(cpu_usage_pct) AS cpu_usage_pct, avg(cpu_iowait_pct) AS cpu_iowait_pct,
           avg(load_avg_1m) AS load_avg_1m
    FROM b WHERE kind = 'cpu' GROUP BY ALL
), mem AS (
    SELECT target_id, bucket_time, avg(mem_used_pct) AS mem_used_pct, avg(swap_used_pct) AS swap_used_pct
    FROM b WHERE kind = 'memory' GROUP BY ALL
)
SELECT coalesce(c.target_id, m.target_id) AS target_id, coalesce(c.bucket_time, m.bucket_time) AS bucket_time,
       c.cpu_usage_pct, c.cpu_iowait_pct, c.load_avg_1m, m.mem_used_pct, m.swap_used_pct
FROM cpu c FULL OUTER JOIN mem m ON c.target_id = m.target_id AND c.bucket_time = m.bucket_time
