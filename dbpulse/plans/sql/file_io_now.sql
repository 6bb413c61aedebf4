-- Per target and file instrument: IOPS, throughput and latencies between the two newest snapshots.
WITH f AS (
    SELECT target_id, collect_time, event_name,
           CASE WHEN lower(event_name) LIKE 'wait/io/file/innodb/innodb_data_file%' THEN 'DATA'
                WHEN lower(event_name) LIKE 'wait/io/file/innodb/innodb_log_file%' THEN 'LOG'
                WHEN lower(event_name) LIKE 'wait/io/file/innodb/innodb_temp%' THEN 'TEMP'
                WHEN lower(event_name) LIKE 'wait/io/file/sql/binlog%' THEN 'BINLOG'
                WHEN lower(event_name) LIKE 'wait/io/file/sql/relaylog%' THEN 'RELAYLOG'
                WHEN lower(event_name) LIKE '%temp%' OR lower(event_name) LIKE '%tmp%' THEN 'TEMP'
                ELSE 'OTHER' END AS file_category,
           CAST(count_read_cum AS DECIMAL(20, 0)) AS rd, CAST(count_write_cum AS DECIMAL(20, 0)) AS wr,
           CAST(count_misc_cum AS DECIMAL(20, 0)) AS misc, sum_bytes_read_cum AS brd, sum_bytes_write_cum AS bwr,
           sum_timer_read_ps_cum AS trd, sum_timer_write_ps_cum AS twr, sum_timer_misc_ps_cum AS tmisc
    FROM file_io
    WHERE lower(event_name) LIKE 'wait/io/file/%' AND count_star_cum > 0
), win AS (SELECT *, max(collect_time) OVER (PARTITION BY target_id) AS newest FROM f
)
, w3 AS (SELECT * FROM win WHERE collect_time >= newest - INTERVAL 3 MINUTE
), pairs AS (
    SELECT target_id, event_name, file_category, collect_time, newest, lag(collect_time) OVER w AS pt,
           greatest(rd - lag(rd) OVER w, 0) AS d_rd, greatest(wr - lag(wr) OVER w, 0) AS d_wr,
           greatest(misc - lag(misc) OVER w, 0) AS d_misc, greatest(brd - lag(brd) OVER w, 0) AS d_brd,
           greatest(bwr - lag(bwr) OVER w, 0) AS d_bwr, greatest(trd - lag(trd) OVER w, 0) AS d_trd,
           greatest(twr - lag(twr) OVER w, 0) AS d_twr, greatest(tmisc - lag(tmisc) OVER w, 0) AS d_tmisc
    FROM w3 WINDOW w AS (PARTITION BY target_id, event_name ORDER BY collect_time)
), kept AS (
    SELECT *, (epoch_us(collect_time) - epoch_us(pt)) / 1e6 AS el,
           CAST(d_trd AS DOUBLE) / nullif(CAST(d_rd AS DOUBLE), 0) / 1e9 AS ar,
           CAST(d_twr AS DOUBLE) / nullif(CAST(d_wr AS DOUBLE), 0) / 1e9 AS aw,
           CAST(d_tmisc AS DOUBLE) / nullif(CAST(d_misc AS DOUBLE), 0) / 1e9 AS am
    FROM pairs
    WHERE collect_time = newest AND pt IS NOT NULL AND (epoch_us(collect_time) - epoch_us(pt)) / 1e6 <= 120
      AND d_rd + d_wr + d_misc > 0
)
SELECT target_id, event_name, file_category, collect_time, round((d_rd + d_wr) / nullif(el, 0), 1) AS iops,
       round(CAST(d_brd AS DOUBLE) / 1048576 / nullif(el, 0), 3) AS read_mb_per_sec,
       round(CAST(d_bwr AS DOUBLE) / 1048576 / nullif(el, 0), 3) AS write_mb_per_sec,
       round(ar, 3) AS avg_read_ms, round(aw, 3) AS avg_write_ms, round(am, 3) AS avg_misc_ms,
       CASE WHEN ar >= 20 OR aw >= 20 THEN 'CRITICAL'
            WHEN file_category IN ('LOG', 'BINLOG', 'RELAYLOG') AND am >= 20 THEN 'CRITICAL'
            WHEN ar >= 5 OR aw >= 5 THEN 'WARNING'
            WHEN file_category IN ('LOG', 'BINLOG', 'RELAYLOG') AND am >= 5 THEN 'WARNING'
            ELSE 'NORMAL' END AS risk_level
FROM kept
