-- Per target and every closed minute of the whole history: workload rates as ratios of summed deltas to summed seconds.
WITH gs AS (
    SELECT DISTINCT ON (target_id, collect_time, variable_name)
           target_id, collect_time, upper(variable_name) AS name,
           CASE WHEN regexp_matches(variable_value, '^-?[0-9]+(\.[0-9]+)?$')
                THEN TRY_CAST(variable_value AS DECIMAL(38, 6)) END AS v
    FROM status_counters
    WHERE upper(variable_name) IN (
        'CONNECTIONS', 'ABORTED_CONNECTS', 'ABORTED_CLIENTS', 'MAX_USED_CONNECTIONS', 'THREADS_CONNECTED',
        'THREADS_RUNNING', 'THREADS_CACHED', 'THREADS_CREATED', 'QUESTIONS', 'QUERIES', 'SLOW_QUERIES', 'COM_SELECT',
        'COM_INSERT', 'COM_UPDATE', 'COM_DELETE', 'COM_COMMIT', 'COM_ROLLBACK', 'BYTES_RECEIVED', 'BYTES_SENT',
        'OPEN_TABLES', 'OPENED_TABLES', 'CREATED_TMP_TABLES', 'CREATED_TMP_DISK_TABLES', 'CREATED_TMP_FILES',
        'HANDLER_READ_KEY', 'HANDLER_READ_RND_NEXT', 'HANDLER_WRITE', 'HANDLER_UPDATE', 'HANDLER_DELETE',
        'INNODB_BUFFER_POOL_READ_REQUESTS', 'INNODB_BUFFER_POOL_READS', 'INNODB_BUFFER_POOL_WRITE_REQUESTS',
        'INNODB_BUFFER_POOL_PAGES_TOTAL', 'INNODB_BUFFER_POOL_PAGES_DATA', 'INNODB_BUFFER_POOL_PAGES_DIRTY',
        'INNODB_BUFFER_POOL_PAGES_FREE', 'INNODB_DATA_READ', 'INNODB_DATA_WRITTEN', 'INNODB_DATA_FSYNCS',
        'INNODB_OS_LOG_WRITTEN', 'INNODB_LOG_WAITS', 'INNODB_ROWS_READ', 'INNODB_ROWS_INSERTED', 'INNODB_ROWS_UPDATED',
        'INNODB_ROWS_DELETED', 'INNODB_ROW_LOCK_WAITS', 'INNODB_ROW_LOCK_TIME', 'INNODB_ROW_LOCK_CURRENT_WAITS')
), piv AS (
    SELECT target_id, collect_time,
           max(v) FILTER (WHERE name = 'QUERIES') AS q,
           max(v) FILTER (WHERE name = 'QUESTIONS') AS qs,
           max(v) FILTER (WHERE name = 'COM_COMMIT') AS cm,
           max(v) FILTER (WHERE name = 'COM_ROLLBACK') AS rb,
           max(v) FILTER (WHERE name = 'COM_SELECT') AS sel,
           max(v) FILTER (WHERE name = 'COM_INSERT') AS ins,
           max(v) FILTER (WHERE name = 'COM_UPDATE') AS upd,
           max(v) FILTER (WHERE name = 'COM_DELETE') AS del,
           max(v) FILTER (WHERE name = 'SLOW_QUERIES') AS slow,
           max(v) FILTER (WHERE name = 'BYTES_SENT') AS sent,
           max(v) FILTER (WHERE name = 'CREATED_TMP_DISK_TABLES') AS tmpd,
           max(v) FILTER (WHERE name = 'CREATED_TMP_TABLES') AS tmp,
           max(v) FILTER (WHERE name = 'INNODB_BUFFER_POOL_READS') AS rd,
           max(v) FILTER (WHERE name = 'INNODB_BUFFER_POOL_READ_REQUESTS') AS rq,
           max(v) FILTER (WHERE name = 'THREADS_RUNNING') AS running,
           max(v) FILTER (WHERE name = 'THREADS_CONNECTED') AS connected,
           max(v) FILTER (WHERE name = 'INNODB_ROW_LOCK_CURRENT_WAITS') AS lockwaits
    FROM gs GROUP BY target_id, collect_time
)
, win AS (
    SELECT *, max(collect_time) OVER (PARTITION BY target_id) AS newest FROM piv
), w24 AS (
    SELECT * FROM win
), pairs AS (
    SELECT *,
           lag(collect_time) OVER w AS pt,
           greatest(q - lag(q) OVER w, 0) AS dq, greatest(cm - lag(cm) OVER w, 0) AS dcm,
           greatest(rb - lag(rb) OVER w, 0) AS drb, greatest(sel - lag(sel) OVER w, 0) AS dsel,
           greatest(ins - lag(ins) OVER w, 0) AS dins, greatest(upd - lag(upd) OVER w, 0) AS dupd,
           greatest(del - lag(del) OVER w, 0) AS ddel, greatest(slow - lag(slow) OVER w, 0) AS dslow,
           greatest(sent - lag(sent) OVER w, 0) AS dsent, greatest(rd - lag(rd) OVER w, 0) AS drd,
           greatest(rq - lag(rq) OVER w, 0) AS drq
    FROM w24 WINDOW w AS (PARTITION BY target_id ORDER BY collect_time)
), kept AS (
    SELECT *, (epoch_us(collect_time) - epoch_us(pt)) / 1e6 AS el, date_trunc('minute', collect_time) AS bucket_time
    FROM pairs
    WHERE pt IS NOT NULL AND (epoch_us(collect_time) - epoch_us(pt)) / 1e6 <= 15
      AND date_trunc('minute', collect_time) < date_trunc('minute', newest)
)
SELECT target_id, bucket_time,
       round(sum(dq) / nullif(sum(el), 0), 2) AS qps,
       round((sum(dcm) + sum(drb)) / nullif(sum(el), 0), 2) AS tps,
       round(sum(dsel) / nullif(sum(el), 0), 2) AS select_per_sec,
       round((sum(dins) + sum(dupd) + sum(ddel)) / nullif(sum(el), 0), 2) AS dml_per_sec,
       round(sum(dslow) / nullif(sum(el), 0), 2) AS slow_per_sec,
       round(sum(dsent) / 1048576 / nullif(sum(el), 0), 3) AS net_sent_mb_per_sec,
       round(100 * (sum(drq) - sum(drd)) / nullif(sum(drq), 0), 2) AS buffer_hit_pct,
       round(avg(running), 2) AS avg_threads_running,
       round(avg(connected), 2) AS avg_threads_connected
FROM kept GROUP BY target_id, bucket_time
