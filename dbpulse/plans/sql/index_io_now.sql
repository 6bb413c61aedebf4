-- Per target, index I/O between the two newest snapshots: usage class, overall and per-table rank, risk.
WITH ix AS (
    SELECT target_id, collect_time, object_schema, table_name, index_name,
           CAST(count_star_cum AS DECIMAL(20, 0)) AS cnt, CAST(count_read_cum AS DECIMAL(20, 0)) AS rd,
           CAST(count_write_cum AS DECIMAL(20, 0)) AS wr, CAST(sum_timer_wait_ps_cum AS DECIMAL(20, 0)) AS tmr,
           CAST(count_fetch_cum AS DECIMAL(20, 0)) AS fetch
    FROM object_wait_stats
    WHERE source = 'index_io' AND count_star_cum > 0
      AND lower(object_schema) NOT IN ('mysql', 'performance_schema', 'information_schema', 'sys')
)
, win AS (SELECT *, max(collect_time) OVER (PARTITION BY target_id) AS newest FROM ix
), w3 AS (SELECT * FROM win WHERE collect_time >= newest - INTERVAL 3 MINUTE
), pairs AS (
    SELECT target_id, object_schema, table_name, index_name, collect_time, newest, lag(collect_time) OVER w AS pt,
           greatest(cnt - lag(cnt) OVER w, 0) AS d_cnt, greatest(rd - lag(rd) OVER w, 0) AS d_rd,
           greatest(wr - lag(wr) OVER w, 0) AS d_wr, greatest(tmr - lag(tmr) OVER w, 0) AS d_tmr
    FROM w3 WINDOW w AS (PARTITION BY target_id, object_schema, table_name, index_name ORDER BY collect_time)
), kept AS (
    SELECT *, (epoch_us(collect_time) - epoch_us(pt)) / 1e6 AS el,
           CAST(d_tmr AS DOUBLE) / nullif(CAST(d_cnt AS DOUBLE), 0) / 1e9 AS avg_ms
    FROM pairs
    WHERE collect_time = newest AND pt IS NOT NULL AND (epoch_us(collect_time) - epoch_us(pt)) / 1e6 <= 120
      AND d_cnt > 0
)
SELECT target_id, object_schema, table_name, index_name, collect_time, d_cnt AS delta_count,
       round(avg_ms, 3) AS avg_wait_ms,
       CASE WHEN index_name IS NULL AND d_rd > 0 THEN 'NO_INDEX_READ'
            WHEN index_name IS NULL AND d_wr > 0 THEN 'INSERT_OR_WRITE_PATH'
            WHEN index_name IS NULL THEN 'NO_INDEX'
            WHEN d_rd = 0 THEN 'WRITE_ONLY_INDEX' WHEN d_wr = 0 THEN 'READ_ONLY'
            WHEN d_rd >= 5 * d_wr THEN 'READ_HEAVY' WHEN d_wr >= 5 * d_rd THEN 'WRITE_HEAVY' ELSE 'MIXED' END
         AS usage_class,
       row_number() OVER (PARTITION BY target_id
                          ORDER BY d_cnt DESC, object_schema, table_name, index_name NULLS LAST) AS rank_io,
       row_number() OVER (PARTITION BY target_id, object_schema, table_name
                          ORDER BY d_cnt DESC, object_schema, table_name, index_name NULLS LAST) AS rank_table_io,
       CASE WHEN (index_name IS NULL AND d_rd / nullif(el, 0) >= 100) OR avg_ms >= 10 THEN 'CRITICAL'
            WHEN (index_name IS NULL AND d_rd > 0) OR avg_ms >= 1 THEN 'WARNING' ELSE 'NORMAL' END AS risk_level
FROM kept
