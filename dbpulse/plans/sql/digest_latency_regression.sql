-- Statements whose average latency over the last hour exceeds twice that of the 24 hours before.
WITH dg AS (
    SELECT DISTINCT ON (target_id, schema_name, digest, collect_time) * FROM digest_history WHERE digest IS NOT NULL
), pairs AS (
    SELECT *, max(collect_time) OVER (PARTITION BY target_id) AS t, lag(collect_time) OVER w AS pt,
           greatest(count_star_cum - lag(count_star_cum) OVER w, 0) AS n,
           greatest(sum_timer_wait_ps_cum - lag(sum_timer_wait_ps_cum) OVER w, 0) AS ps,
           greatest(sum_rows_examined_cum - lag(sum_rows_examined_cum) OVER w, 0) AS examined
    FROM dg WINDOW w AS (PARTITION BY target_id, schema_name, digest ORDER BY collect_time)
), placed AS (
    SELECT *, collect_time > t - INTERVAL 1 HOUR AS recent FROM pairs
    WHERE pt >= collect_time - INTERVAL 30 MINUTE AND collect_time > t - INTERVAL 25 HOUR
), sums AS (
    SELECT target_id, schema_name, digest,
           sum(n) FILTER (WHERE recent) AS rn, sum(n) FILTER (WHERE NOT recent) AS bn,
           sum(ps) FILTER (WHERE recent)::DOUBLE / 1e9 AS rms, sum(ps) FILTER (WHERE NOT recent)::DOUBLE / 1e9 AS bms,
           sum(examined) FILTER (WHERE recent)::DOUBLE AS rx, sum(examined) FILTER (WHERE NOT recent)::DOUBLE AS bx
    FROM placed GROUP BY ALL
)
SELECT target_id, schema_name, digest, rn AS recent_count, bn AS baseline_count, rms / rn AS recent_avg_ms,
       bms / bn AS baseline_avg_ms, (rms / rn) / nullif(bms / bn, 0) AS slowdown,
       rx / rn AS recent_avg_rows_examined, bx / bn AS baseline_avg_rows_examined
FROM sums WHERE rn > 0 AND bn > 0 AND rms / rn > 2 * (bms / bn)
