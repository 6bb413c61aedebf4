-- Per target and closed minute: file IOPS, throughput and count-weighted latency.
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
, w24 AS (SELECT * FROM win WHERE collect_time >= newest - INTERVAL 24 HOUR
), pairs AS (
    SELECT target_id, collect_time, newest, lag(collect_time) OVER w AS pt,
           greatest(rd - lag(rd) OVER w, 0) AS d_rd, greatest(wr - lag(wr) OVER w, 0) AS d_wr,
           greatest(misc - lag(misc) OVER w, 0) AS d_misc, greatest(brd - lag(brd) OVER w, 0) AS d_brd,
           greatest(bwr - lag(bwr) OVER w, 0) AS d_bwr, greatest(trd - lag(trd) OVER w, 0) AS d_trd,
           greatest(twr - lag(twr) OVER w, 0) AS d_twr, greatest(tmisc - lag(tmisc) OVER w, 0) AS d_tmisc
    FROM w24 WINDOW w AS (PARTITION BY target_id, event_name ORDER BY collect_time)
), kept AS (
    SELECT *, date_trunc('minute', collect_time) AS bucket_time FROM pairs
    WHERE pt IS NOT NULL AND (epoch_us(collect_time) - epoch_us(pt)) / 1e6 <= 120
      AND date_trunc('minute', collect_time) < date_trunc('minute', newest)
)
SELECT target_id, bucket_time, round((sum(d_rd) + sum(d_wr)) / 60.0, 1) AS iops,
       round(sum(d_rd) / 60.0, 1) AS read_iops, round(sum(d_wr) / 60.0, 1) AS write_iops,
       round(sum(d_misc) / 60.0, 1) AS misc_iops,
       round(CAST(sum(d_brd) AS DOUBLE) / 1048576 / 60.0, 3) AS read_mb_per_sec,
       round(CAST(sum(d_bwr) AS DOUBLE) / 1048576 / 60.0, 3) AS write_mb_per_sec,
       round(CAST(sum(d_trd) AS DOUBLE) / nullif(CAST(sum(d_rd) AS DOUBLE), 0) / 1e9, 3) AS avg_read_ms,
       round(CAST(sum(d_twr) AS DOUBLE) / nullif(CAST(sum(d_wr) AS DOUBLE), 0) / 1e9, 3) AS avg_write_ms,
       round(CAST(sum(d_tmisc) AS DOUBLE) / nullif(CAST(sum(d_misc) AS DOUBLE), 0) / 1e9, 3) AS avg_misc_ms
FROM kept GROUP BY target_id, bucket_time
