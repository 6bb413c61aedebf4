-- Latest per-second workload rates per target, with risk level and reasons.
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
), w15 AS (
    SELECT * FROM win WHERE collect_time >= newest - INTERVAL 15 SECOND
), pairs AS (
    SELECT target_id, collect_time, running, lockwaits,
           lag(collect_time) OVER w AS pt,
           greatest(q - lag(q) OVER w, 0) AS dq, greatest(qs - lag(qs) OVER w, 0) AS dqs,
           greatest(cm - lag(cm) OVER w, 0) AS dcm, greatest(rb - lag(rb) OVER w, 0) AS drb,
           greatest(sel - lag(sel) OVER w, 0) AS dsel, greatest(ins - lag(ins) OVER w, 0) AS dins,
           greatest(upd - lag(upd) OVER w, 0) AS dupd, greatest(del - lag(del) OVER w, 0) AS ddel,
           greatest(slow - lag(slow) OVER w, 0) AS dslow, greatest(sent - lag(sent) OVER w, 0) AS dsent,
           greatest(tmpd - lag(tmpd) OVER w, 0) AS dtmpd, greatest(tmp - lag(tmp) OVER w, 0) AS dtmp,
           greatest(rd - lag(rd) OVER w, 0) AS drd, greatest(rq - lag(rq) OVER w, 0) AS drq,
           row_number() OVER (PARTITION BY target_id ORDER BY collect_time DESC) AS rn
    FROM w15 WINDOW w AS (PARTITION BY target_id ORDER BY collect_time)
), newest AS (
    SELECT *, (epoch_us(collect_time) - epoch_us(pt)) / 1e6 AS el,
           100.0 * dtmpd / nullif(dtmp, 0) AS tmp_pct,
           100.0 * (1 - drd / nullif(drq, 0)) AS hit
    FROM pairs WHERE rn = 1 AND pt IS NOT NULL
)
SELECT target_id, collect_time, pt AS prev_collect_time, round(el, 3) AS elapsed_sec,
       round(dq / nullif(el, 0), 2) AS qps, round(dqs / nullif(el, 0), 2) AS questions_per_sec,
       round((dcm + drb) / nullif(el, 0), 2) AS tps, round(dsel / nullif(el, 0), 2) AS select_per_sec,
       round((dins + dupd + ddel) / nullif(el, 0), 2) AS dml_per_sec,
       round(dslow / nullif(el, 0), 2) AS slow_queries_per_sec, round(dsent / nullif(el, 0), 2) AS bytes_sent_per_sec,
       round(tmp_pct, 2) AS tmp_disk_table_pct, round(hit, 2) AS buffer_hit_pct,
       running AS threads_running, lockwaits AS row_lock_current_waits,
       CASE WHEN running >= 50 OR lockwaits >= 10 THEN 'CRITICAL'
            WHEN running >= 30 OR hit < 95 OR tmp_pct >= 50 THEN 'WARNING' ELSE 'NORMAL' END AS risk_level,
       nullif(concat_ws(', ',
              CASE WHEN running >= 30 THEN 'THREADS_RUNNING_HIGH' END,
              CASE WHEN lockwaits >= 1 THEN 'ROW_LOCK_WAITS' END,
              CASE WHEN hit < 95 THEN 'BUFFER_HIT_LOW' END,
              CASE WHEN tmp_pct >= 50 THEN 'DISK_TMP_HIGH' END), '') AS risk_reason
FROM newest
