-- Per target, table lock waits between the two newest snapshots, ranked by wait time.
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
), w3 AS (SELECT * FROM win WHERE collect_time >= newest - INTERVAL 3 MINUTE
), pairs AS (
    SELECT target_id, object_schema, table_name, collect_time, newest, lag(collect_time) OVER w AS pt,
           greatest(cnt - lag(cnt) OVER w, 0) AS d_cnt, greatest(tmr - lag(tmr) OVER w, 0) AS d_tmr
    FROM w3 WINDOW w AS (PARTITION BY target_id, object_schema, table_name ORDER BY collect_time)
), kept AS (
    SELECT *, (epoch_us(collect_time) - epoch_us(pt)) / 1e6 AS el,
           CAST(d_tmr AS DOUBLE) / nullif(CAST(d_cnt AS DOUBLE), 0) / 1e9 AS avg_ms
    FROM pairs
    WHERE collect_time = newest AND pt IS NOT NULL AND (epoch_us(collect_time) - epoch_us(pt)) / 1e6 <= 120
      AND d_cnt > 0
)
SELECT target_id, object_schema, table_name, collect_time, d_cnt AS delta_count,
       round(d_cnt / nullif(el, 0), 2) AS lock_wait_per_sec, round(avg_ms, 3) AS avg_lock_wait_ms,
       row_number() OVER (PARTITION BY target_id ORDER BY d_tmr DESC, object_schema, table_name) AS rank_lock,
       CASE WHEN avg_ms >= 100 THEN 'CRITICAL' WHEN d_cnt / nullif(el, 0) >= 100 THEN 'WARNING'
            WHEN avg_ms >= 10 THEN 'WARNING' ELSE 'NORMAL' END AS risk_level,
       nullif(concat_ws(', ', CASE WHEN avg_ms >= 10 THEN 'LOCK_WAIT_LATENCY_HIGH' END,
                             CASE WHEN d_cnt / nullif(el, 0) >= 100 THEN 'LOCK_CONTENTION_HIGH' END), '') AS risk_reason
FROM kept
