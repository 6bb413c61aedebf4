-- One host-resource card per target: newest CPU and memory samples, agent heartbeats and an eight-level status.
WITH ref AS (SELECT max(collect_time) AS as_of FROM host_samples
), c AS (
    SELECT * FROM (SELECT h.*, row_number() OVER (PARTITION BY target_id ORDER BY collect_time DESC) AS rn
                   FROM host_samples h, ref WHERE kind = 'cpu' AND collect_time <= as_of) WHERE rn = 1
), m AS (
    SELECT * FROM (SELECT h.*, row_number() OVER (PARTITION BY target_id ORDER BY collect_time DESC) AS rn
                   FROM host_samples h, ref WHERE kind = 'memory' AND collect_time <= as_of) WHERE rn = 1
), hc AS (
    SELECT * FROM (SELECT h.*, row_number() OVER (PARTITION BY target_id ORDER BY collect_time DESC) AS rn
                   FROM collector_health h, ref WHERE upper(module_name) = 'OS_CPU' AND collect_time <= as_of)
    WHERE rn = 1
), hm AS (
    SELECT * FROM (SELECT h.*, row_number() OVER (PARTITION BY target_id ORDER BY collect_time DESC) AS rn
                   FROM collector_health h, ref WHERE upper(module_name) = 'OS_MEMORY' AND collect_time <= as_of)
    WHERE rn = 1
), targets AS (SELECT DISTINCT target_id FROM status_counters
), j AS (
    SELECT t.target_id, ref.as_of, c.collect_time AS ct, m.collect_time AS mt, c.cpu_usage_pct, m.mem_used_pct,
           m.swap_used_pct, c.status AS cs, m.status AS ms, hc.status AS hcs, hm.status AS hms,
           hc.collect_time AS hct, hm.collect_time AS hmt
    FROM targets t CROSS JOIN ref LEFT JOIN c ON c.target_id = t.target_id LEFT JOIN m ON m.target_id = t.target_id
    LEFT JOIN hc ON hc.target_id = t.target_id LEFT JOIN hm ON hm.target_id = t.target_id
)
SELECT target_id, ct AS cpu_collect_time, mt AS mem_collect_time, cpu_usage_pct, mem_used_pct, swap_used_pct,
       CAST(round((epoch_us(as_of) - epoch_us(ct)) / 1e6) AS BIGINT) AS cpu_age_sec,
       CAST(round((epoch_us(as_of) - epoch_us(mt)) / 1e6) AS BIGINT) AS mem_age_sec,
       CASE WHEN ct IS NULL AND mt IS NULL AND hct IS NULL AND hmt IS NULL THEN 'AGENT_REQUIRED'
            WHEN hcs = 'FAIL' OR hms = 'FAIL' THEN 'FAIL'
            WHEN ct IS NULL AND mt IS NULL THEN 'NO_DATA'
            WHEN (ct IS NOT NULL AND (epoch_us(as_of) - epoch_us(ct)) / 1e6 > 30)
              OR (mt IS NOT NULL AND (epoch_us(as_of) - epoch_us(mt)) / 1e6 > 30) THEN 'STALE'
            WHEN cpu_usage_pct >= 90 OR mem_used_pct >= 90 OR coalesce(swap_used_pct, 0) >= 10 THEN 'CRITICAL'
            WHEN cpu_usage_pct >= 80 OR mem_used_pct >= 80 OR coalesce(swap_used_pct, 0) > 0 THEN 'WARN'
            WHEN ct IS NULL OR mt IS NULL OR cs = 'PARTIAL' OR ms = 'PARTIAL' THEN 'PARTIAL'
            ELSE 'NORMAL' END AS resource_status,
       CASE WHEN cpu_usage_pct IS NULL THEN 'neu' WHEN cpu_usage_pct >= 90 THEN 'crit' WHEN cpu_usage_pct >= 80 THEN 'warn'
            ELSE 'ok' END AS cpu_status,
       CASE WHEN mem_used_pct IS NULL THEN 'neu' WHEN mem_used_pct >= 90 THEN 'crit' WHEN mem_used_pct >= 80 THEN 'warn'
            ELSE 'ok' END AS mem_status,
       CASE WHEN swap_used_pct IS NULL THEN 'neu' WHEN swap_used_pct >= 10 THEN 'crit' WHEN swap_used_pct > 0 THEN 'warn'
            ELSE 'ok' END AS swap_status
FROM j
