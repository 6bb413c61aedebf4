-- Per target and closed minute: table lock waits per second and count-weighted average lock wait.
WITH ix AS (
    SELECT target_id, collect_time, object_schema, table_name, index_name,
           CAST(count_star_cum AS DECIMAL(20, 0)) AS cnt, CAST(count_read_cum AS DECIMAL(20, 0)) AS rd,
           CAST(count_write_cum AS DECIMAL(20, 0)) AS wr, CAST(sum_timer_wait_ps_cum AS DECIMAL(20, 0)) AS tmr,
           CAST(count_fetch_cum AS DECIMAL(20, 0)) AS fetch
    FROM object_wait_stats
    WHERE source = 'table_lock' AND count_star_cum > 0
      AND lower(object_schema) NOT IN ('mysql', 'performance_schema', 'information_schema', 'sys')
)
, win AS (SELECT *, max(collect_time) OVER (PARTITION BY target_id) AS newest FROM ix
), w24 AS (SELECT * FROM win WHERE collect_time >= newest - INTERVAL 24 HOUR
), pairs AS (
    SELECT target_id, collect_time, newest, lag(collect_time) OVER w AS pt,
           greatest(cnt - lag(cnt) OVER w, 0) AS d_cnt, greatest(rd - lag(rd) OVER w, 0) AS d_rd,
           greatest(wr - lag(wr) OVER w, 0) AS d_wr, greatest(tmr - lag(tmr) OVER w, 0) AS d_tmr
    FROM w24 WINDOW w AS (PARTITION BY target_id, object_schema, table_name ORDER BY collect_time)
), kept AS (
    SELECT *, date_trunc('minute', collect_time) AS bucket_time FROM pairs
    WHERE pt IS NOT NULL AND (epoch_us(collect_time) - epoch_us(pt)) / 1e6 <= 120
      AND date_trunc('minute', collect_time) < date_trunc('minute', newest)
)
SELECT target_id, bucket_time, round(sum(d_cnt) / 60.0, 2) AS lock_wait_per_sec,
       round(sum(d_rd) / 60.0, 2) AS read_lock_per_sec, round(sum(d_wr) / 60.0, 2) AS write_lock_per_sec,
       round(CAST(sum(d_tmr) AS DOUBLE) / nullif(CAST(sum(d_cnt) AS DOUBLE), 0) / 1e9, 3) AS avg_lock_wait_ms
FROM kept GROUP BY target_id, bucket_time
