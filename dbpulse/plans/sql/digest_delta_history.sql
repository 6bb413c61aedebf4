-- Whole-history per-interval deltas of every statement digest per target.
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
, pairs AS (
    SELECT target_id, schema_name, digest, collect_time, lag(collect_time) OVER w AS pt,
           greatest(cnt - lag(cnt) OVER w, 0) AS d_cnt, greatest(tmr - lag(tmr) OVER w, 0) AS d_tmr,
           greatest(lck - lag(lck) OVER w, 0) AS d_lck, greatest(exam - lag(exam) OVER w, 0) AS d_exam
    FROM dg WINDOW w AS (PARTITION BY target_id, schema_name, digest ORDER BY collect_time)
)
SELECT target_id, schema_name, digest, collect_time, pt AS prev_collect_time,
       d_cnt AS delta_count, d_tmr AS delta_timer_ps, d_lck AS delta_lock_ps, d_exam AS delta_rows_examined
FROM pairs
WHERE pt IS NOT NULL AND (epoch_us(collect_time) - epoch_us(pt)) / 1e6 <= 120
