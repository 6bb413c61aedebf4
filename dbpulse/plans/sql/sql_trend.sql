-- Per target and closed minute: statement executions, executions per second, active statements, latency.
WITH dg AS (
    SELECT DISTINCT ON (target_id, collect_time, schema_name, digest) *
    FROM (SELECT target_id, collect_time,
                 CASE WHEN schema_name IS NULL OR schema_name = '' THEN '(global)' ELSE schema_name END AS schema_name,
                 digest,
                 CAST(count_star_cum AS DECIMAL(20, 0)) AS cnt, CAST(sum_timer_wait_ps_cum AS DECIMAL(20, 0)) AS tmr,
                 CAST(sum_lock_time_ps_cum AS DECIMAL(20, 0)) AS lck,
                 CAST(sum_rows_examined_cum AS DECIMAL(20, 0)) AS exam,
                 CAST(sum_rows_sent_cum AS DECIMAL(20, 0)) AS sent,
                 CAST(sum_no_index_used_cum AS DECIMAL(20, 0)) AS noidx,
                 first_seen, last_seen
          FROM digest_stats WHERE digest IS NOT NULL AND count_star_cum > 0)
)
, win AS (
    SELECT *, max(collect_time) OVER (PARTITION BY target_id) AS newest FROM dg
), w24 AS (SELECT * FROM win WHERE collect_time >= newest - INTERVAL 24 HOUR
), pairs AS (
    SELECT target_id, collect_time, newest, lag(collect_time) OVER w AS pt,
           greatest(cnt - lag(cnt) OVER w, 0) AS d_cnt, greatest(tmr - lag(tmr) OVER w, 0) AS d_tmr,
           greatest(noidx - lag(noidx) OVER w, 0) AS d_noidx
    FROM w24 WINDOW w AS (PARTITION BY target_id, schema_name, digest ORDER BY collect_time)
), kept AS (
    SELECT *, date_trunc('minute', collect_time) AS bucket_time FROM pairs
    WHERE pt IS NOT NULL AND (epoch_us(collect_time) - epoch_us(pt)) / 1e6 <= 120
      AND date_trunc('minute', collect_time) < date_trunc('minute', newest)
)
SELECT target_id, bucket_time, CAST(sum(d_cnt) AS DECIMAL(20, 0)) AS exec_count,
       round(sum(d_cnt) / 60.0, 2) AS exec_per_sec,
       round(CAST(sum(d_tmr) AS DOUBLE) / 1e12 / 60.0, 3) AS avg_active_sql,
       round(CAST(sum(d_tmr) AS DOUBLE) / 1e9 / nullif(CAST(sum(d_cnt) AS DOUBLE), 0), 3) AS avg_elapsed_ms,
       round(sum(d_noidx) / 60.0, 2) AS no_index_per_sec
FROM kept GROUP BY target_id, bucket_time
