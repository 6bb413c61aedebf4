-- Per target and closed minute: buffer-pool hit, dirty and free ratios and page rates, summed over pools first.
WITH b AS (
    SELECT *, max(collect_time) OVER (PARTITION BY target_id) AS newest FROM buffer_pools
), w24 AS (SELECT * FROM b WHERE collect_time >= newest - INTERVAL 24 HOUR
), pairs AS (
    SELECT *, lag(collect_time) OVER w AS pt,
           greatest(number_pages_read_cum - lag(number_pages_read_cum) OVER w, 0) AS d_rd,
           greatest(number_pages_get_cum - lag(number_pages_get_cum) OVER w, 0) AS d_get,
           greatest(number_pages_written_cum - lag(number_pages_written_cum) OVER w, 0) AS d_wr
    FROM w24 WINDOW w AS (PARTITION BY target_id, pool_id ORDER BY collect_time)
), kept AS (
    SELECT *, (epoch_us(collect_time) - epoch_us(pt)) / 1e6 AS el FROM pairs
    WHERE pt IS NOT NULL AND (epoch_us(collect_time) - epoch_us(pt)) / 1e6 <= 30
), snap AS (
    SELECT target_id, collect_time, date_trunc('minute', collect_time) AS bucket_time, any_value(newest) AS newest,
           sum(d_rd) AS reads, sum(d_get) AS gets, sum(d_wr) AS written, max(el) AS snap_el,
           CAST(round(100.0 * sum(modified_database_pages) / nullif(sum(database_pages), 0), 2) AS DECIMAL(38, 6)) AS dirty,
           CAST(round(100.0 * sum(free_buffers) / nullif(sum(pool_size_pages), 0), 2) AS DECIMAL(38, 6)) AS free
    FROM kept GROUP BY target_id, collect_time
)
SELECT target_id, bucket_time,
       round(100 * (1 - CAST(sum(reads) AS DOUBLE) / nullif(CAST(sum(gets) AS DOUBLE), 0)), 2) AS hit_pct,
       round(avg(dirty), 2) AS avg_dirty_pct, round(avg(free), 2) AS avg_free_pct,
       round(CAST(sum(reads) AS DOUBLE) / nullif(sum(snap_el), 0), 2) AS disk_reads_per_sec,
       round(CAST(sum(written) AS DOUBLE) / nullif(sum(snap_el), 0), 2) AS pages_written_per_sec
FROM snap WHERE bucket_time < date_trunc('minute', newest)
GROUP BY target_id, bucket_time
