-- One headline row per target: risk roll-up over ten current-state views, freshness, failed modules,
-- and a seven-level monitor status (the views are inlined as subqueries).
WITH v_workload_now AS (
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
),
v_active_session_now AS (
    WITH act AS (
        SELECT *,
               CASE WHEN wait_event IS NULL OR lower(wait_event) = 'idle' THEN NULL
                    WHEN lower(wait_event) LIKE 'wait/io/file/%' THEN 'IO_FILE'
                    WHEN lower(wait_event) LIKE 'wait/io/table/%' THEN 'IO_TABLE'
                    WHEN lower(wait_event) LIKE 'wait/io/%' THEN 'IO'
                    WHEN lower(wait_event) LIKE 'wait/lock/%' THEN 'LOCK'
                    WHEN lower(wait_event) LIKE 'wait/synch/mutex/%' THEN 'MUTEX'
                    WHEN lower(wait_event) LIKE 'wait/synch/rwlock/%' THEN 'RWLOCK'
                    WHEN lower(wait_event) LIKE 'wait/synch/cond/%' THEN 'COND'
                    WHEN lower(wait_event) LIKE 'wait/synch/%' THEN 'SYNCH'
                    ELSE 'OTHER' END AS wait_class
        FROM session_snapshots
        WHERE command <> 'Sleep' OR (wait_event IS NOT NULL AND wait_event <> 'idle')
    )
    , src AS (SELECT * FROM act)
    , beat AS (SELECT target_id, max(collect_time) AS hb FROM status_counters GROUP BY target_id
    ), mine AS (SELECT target_id, max(collect_time) AS nt FROM src GROUP BY target_id
    ), kept AS (
        SELECT s.* FROM src s JOIN mine m ON s.target_id = m.target_id AND s.collect_time = m.nt
        JOIN beat b ON b.target_id = s.target_id
        WHERE m.nt >= b.hb - INTERVAL 8 SECOND
    )
    SELECT target_id, collect_time, processlist_id, thread_id, user_name, command, wait_class, time_sec, rows_examined, digest,
           CASE WHEN time_sec >= 300 THEN 'Y' ELSE 'N' END AS is_long_running_yn,
           CASE WHEN wait_class = 'LOCK' THEN 'Y' ELSE 'N' END AS is_lock_wait_yn,
           CASE WHEN wait_class = 'LOCK' AND time_sec >= 60 THEN 'CRITICAL' WHEN time_sec >= 300 THEN 'CRITICAL'
                WHEN wait_class = 'LOCK' THEN 'WARNING' WHEN time_sec >= 60 THEN 'WARNING'
                WHEN rows_examined >= 1000000 THEN 'WARNING' ELSE 'NORMAL' END AS risk_level,
           nullif(concat_ws(', ', CASE WHEN time_sec >= 300 THEN 'LONG_RUNNING_5MIN' END,
                            CASE WHEN wait_class = 'LOCK' THEN 'LOCK_WAIT' END,
                            CASE WHEN rows_examined >= 1000000 THEN 'ROWS_EXAMINED_1M' END), '') AS risk_reason
    FROM kept
),
v_processlist_now AS (
    WITH src AS (SELECT * FROM session_snapshots WHERE command <> 'Sleep')
    , beat AS (SELECT target_id, max(collect_time) AS hb FROM status_counters GROUP BY target_id
    ), mine AS (SELECT target_id, max(collect_time) AS nt FROM src GROUP BY target_id
    ), kept AS (
        SELECT s.* FROM src s JOIN mine m ON s.target_id = m.target_id AND s.collect_time = m.nt
        JOIN beat b ON b.target_id = s.target_id
        WHERE m.nt >= b.hb - INTERVAL 8 SECOND
    )
    , ref AS (SELECT max(collect_time) AS as_of FROM status_counters
    ), f AS (SELECT *, coalesce(lower(proc_state) LIKE '%lock%', false) AS l FROM kept)
    SELECT target_id, collect_time, processlist_id AS id, user_name, command, proc_state, time_sec,
           CASE WHEN time_sec >= 300 THEN 'Y' ELSE 'N' END AS is_long_running_yn,
           CASE WHEN l THEN 'Y' ELSE 'N' END AS is_lock_wait_yn,
           CASE WHEN time_sec >= 300 THEN 'CRITICAL' WHEN l AND time_sec >= 60 THEN 'CRITICAL'
                WHEN time_sec >= 60 THEN 'WARNING' WHEN l THEN 'WARNING' WHEN rows_examined >= 1000000 THEN 'WARNING'
                ELSE 'NORMAL' END AS risk_level,
           nullif(concat_ws(', ', CASE WHEN time_sec >= 300 THEN 'LONG_RUNNING_5MIN' END,
                            CASE WHEN l THEN 'LOCK_WAIT_HEURISTIC' END,
                            CASE WHEN rows_examined >= 1000000 THEN 'ROWS_EXAMINED_1M' END), '') AS risk_reason,
           CAST(round((epoch_us(as_of) - epoch_us(collect_time)) / 1e6) AS BIGINT) AS data_age_sec
    FROM f CROSS JOIN ref
),
v_innodb_trx_now AS (
    WITH src AS (SELECT *, CAST(trunc((epoch_us(collect_time) - epoch_us(trx_started)) / 1e6) AS BIGINT) AS age, CAST(trunc((epoch_us(collect_time) - epoch_us(trx_wait_started)) / 1e6) AS BIGINT) AS wt FROM session_snapshots WHERE trx_id IS NOT NULL AND trx_id <> 0)
    , beat AS (SELECT target_id, max(collect_time) AS hb FROM status_counters GROUP BY target_id
    ), mine AS (SELECT target_id, max(collect_time) AS nt FROM src GROUP BY target_id
    ), kept AS (
        SELECT s.* FROM src s JOIN mine m ON s.target_id = m.target_id AND s.collect_time = m.nt
        JOIN beat b ON b.target_id = s.target_id
        WHERE m.nt >= b.hb - INTERVAL 8 SECOND
    )
    , f AS (SELECT *, coalesce(trx_rows_locked, 0) AS lk, coalesce(trx_rows_modified, 0) AS md,
                   command = 'Sleep' AND age >= 60 AS idle FROM kept)
    SELECT target_id, collect_time, trx_id, trx_state, age AS trx_age_sec, wt AS trx_wait_sec, command,
           CASE WHEN trx_state = 'LOCK WAIT' THEN 'LOCK_WAIT' WHEN age >= 1800 THEN 'LONG_TRX' WHEN lk >= 10000 THEN 'HEAVY_LOCK'
                WHEN md >= 10000 THEN 'HEAVY_MODIFY' ELSE 'NORMAL' END AS trx_type,
           CASE WHEN idle THEN 'Y' ELSE 'N' END AS idle_in_trx_yn,
           CASE WHEN trx_state = 'LOCK WAIT' AND wt >= 60 THEN 'CRITICAL' WHEN age >= 1800 THEN 'CRITICAL'
                WHEN trx_state = 'LOCK WAIT' THEN 'WARNING' WHEN age >= 300 THEN 'WARNING'
                WHEN lk >= 10000 OR md >= 10000 THEN 'WARNING' ELSE 'NORMAL' END AS risk_level,
           nullif(concat_ws(', ', CASE WHEN trx_state = 'LOCK WAIT' THEN 'LOCK_WAIT' END,
                            CASE WHEN age >= 300 THEN 'LONG_TRX_5MIN' END, CASE WHEN lk >= 10000 THEN 'ROWS_LOCKED_HIGH' END,
                            CASE WHEN md >= 10000 THEN 'ROWS_MODIFIED_HIGH' END, CASE WHEN idle THEN 'IDLE_IN_TRX' END), '')
             AS risk_reason
    FROM f
),
v_lock_tree_now AS (
    WITH src AS (SELECT *, CAST(trunc((epoch_us(collect_time) - epoch_us(wait_started)) / 1e6) AS BIGINT) AS wait_sec FROM lock_waits)
    , beat AS (SELECT target_id, max(collect_time) AS hb FROM status_counters GROUP BY target_id
    ), mine AS (SELECT target_id, max(collect_time) AS nt FROM src GROUP BY target_id
    ), kept AS (
        SELECT s.* FROM src s JOIN mine m ON s.target_id = m.target_id AND s.collect_time = m.nt
        JOIN beat b ON b.target_id = s.target_id
        WHERE m.nt >= b.hb - INTERVAL 8 SECOND
    )
    , f AS (
        SELECT k.*, NOT EXISTS (SELECT 1 FROM kept o WHERE o.target_id = k.target_id AND o.collect_time = k.collect_time
                                                       AND o.waiting_trx_id = k.blocking_trx_id) AS root
        FROM kept k
    )
    SELECT target_id, collect_time, waiting_trx_id, blocking_trx_id, wait_sec, blocking_thread_id, blocking_user,
           CASE WHEN root THEN 'Y' ELSE 'N' END AS root_blocker_yn,
           CASE WHEN blocking_thread_id IS NOT NULL AND wait_sec >= 60 AND coalesce(blocking_user, '') <> 'system user'
                     AND root THEN 'Y' ELSE 'N' END AS kill_candidate_yn,
           CASE WHEN wait_sec >= 300 THEN 'CRITICAL' WHEN wait_sec >= 60 THEN 'WARNING' ELSE 'NORMAL' END AS risk_level,
           nullif(concat_ws(', ', CASE WHEN wait_sec >= 60 THEN 'WAIT_60SEC_OVER' END,
                            CASE WHEN wait_sec >= 300 THEN 'WAIT_300SEC_OVER' END), '') AS risk_reason
    FROM f
),
v_buffer_pool_now AS (
    WITH b AS (
        SELECT *, max(collect_time) OVER (PARTITION BY target_id) AS newest FROM buffer_pools
    ), k AS (
        SELECT *, 100.0 * free_buffers / nullif(pool_size_pages, 0) AS fr,
               100.0 * database_pages / nullif(pool_size_pages, 0) AS da,
               100.0 * modified_database_pages / nullif(database_pages, 0) AS di,
               hit_rate_per_1000 / 10.0 AS hit,
               coalesce(pending_reads, 0) + coalesce(pending_flush_list, 0) AS pend
        FROM b WHERE collect_time = newest
    )
    SELECT target_id, collect_time, pool_id, round(fr, 2) AS free_pct, round(da, 2) AS data_pct, round(di, 2) AS dirty_pct,
           round(hit, 2) AS hit_pct,
           CASE WHEN hit < 90 THEN 'CRITICAL' WHEN fr < 1 THEN 'CRITICAL' WHEN hit < 95 THEN 'WARNING'
                WHEN di >= 75 THEN 'WARNING' WHEN pend >= 100 THEN 'WARNING' ELSE 'NORMAL' END AS risk_level,
           nullif(concat_ws(', ', CASE WHEN hit < 95 THEN 'BUFFER_HIT_LOW' END, CASE WHEN fr < 1 THEN 'FREE_BUFFERS_LOW' END,
                            CASE WHEN di >= 75 THEN 'DIRTY_PAGES_HIGH' END, CASE WHEN pend >= 100 THEN 'IO_PENDING_HIGH' END),
                  '') AS risk_reason
    FROM k
),
v_table_lock_now AS (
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
),
v_top_sql_now AS (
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
    ), w3 AS (SELECT * FROM win WHERE collect_time >= newest - INTERVAL 3 MINUTE
    ), pairs AS (
        SELECT target_id, schema_name, digest, collect_time, newest, lag(collect_time) OVER w AS pt,
               greatest(cnt - lag(cnt) OVER w, 0) AS d_cnt, greatest(tmr - lag(tmr) OVER w, 0) AS d_tmr,
               greatest(lck - lag(lck) OVER w, 0) AS d_lck, greatest(exam - lag(exam) OVER w, 0) AS d_exam,
               greatest(sent - lag(sent) OVER w, 0) AS d_sent, greatest(noidx - lag(noidx) OVER w, 0) AS d_noidx
        FROM w3 WINDOW w AS (PARTITION BY target_id, schema_name, digest ORDER BY collect_time)
    ), kept AS (
        SELECT *, CAST(d_tmr AS DOUBLE) / nullif(CAST(d_cnt AS DOUBLE), 0) / 1e9 AS avg_ms,
               CAST(d_exam AS DOUBLE) / nullif(CAST(d_cnt AS DOUBLE), 0) AS avg_exam,
               CAST(d_exam AS DOUBLE) / nullif(CAST(d_sent AS DOUBLE), 0) AS per_sent
        FROM pairs
        WHERE collect_time = newest AND pt IS NOT NULL AND (epoch_us(collect_time) - epoch_us(pt)) / 1e6 <= 120
          AND d_cnt > 0
    ), txt AS (
        SELECT target_id, schema_name, digest, digest_text, sql_type FROM (
            SELECT *, row_number() OVER (PARTITION BY target_id, schema_name, digest
                                         ORDER BY collect_time DESC, last_seen DESC) AS rn
            FROM (SELECT target_id,
                         nullif(regexp_replace(CASE WHEN schema_name IS NULL OR schema_name = '' THEN '(global)'
                                                    ELSE schema_name END, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS schema_name,
                         nullif(regexp_replace(digest, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS digest,
                         nullif(regexp_replace(digest_text, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS digest_text,
                         collect_time, last_seen
                  FROM digest_texts WHERE digest IS NOT NULL) t0) t1
        CROSS JOIN LATERAL (SELECT CASE
                 WHEN upper(digest_text) LIKE 'SELECT%' THEN 'SELECT' WHEN upper(digest_text) LIKE 'INSERT%' THEN 'INSERT'
                 WHEN upper(digest_text) LIKE 'UPDATE%' THEN 'UPDATE' WHEN upper(digest_text) LIKE 'DELETE%' THEN 'DELETE'
                 WHEN upper(digest_text) LIKE 'CALL%' THEN 'CALL' WHEN upper(digest_text) LIKE 'REPLACE%' THEN 'REPLACE'
                 ELSE 'ETC' END AS sql_type)
        WHERE rn = 1
    )
    SELECT k.target_id, k.schema_name, k.digest, k.collect_time,
           row_number() OVER (PARTITION BY k.target_id ORDER BY k.d_tmr DESC, k.schema_name, k.digest) AS rank_elapsed,
           k.d_cnt AS delta_count, round(CAST(k.d_tmr AS DOUBLE) / 1e9, 2) AS elapsed_ms_total,
           round(k.avg_ms, 3) AS avg_elapsed_ms, round(CAST(k.d_lck AS DOUBLE) / 1e9, 3) AS lock_ms_total,
           round(k.avg_exam, 0) AS avg_rows_examined, round(k.per_sent, 1) AS rows_examined_per_sent,
           CASE WHEN k.avg_ms >= 1000 OR k.avg_exam >= 1e7 THEN 'CRITICAL'
                WHEN k.avg_ms >= 100 OR k.d_noidx > 0 OR k.per_sent >= 1000 OR k.avg_exam >= 1e6 THEN 'WARNING'
                ELSE 'NORMAL' END AS risk_level,
           t.digest_text, t.sql_type
    FROM kept k LEFT JOIN txt t ON t.target_id = k.target_id AND t.schema_name = k.schema_name AND t.digest = k.digest
),
v_index_io_now AS (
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
),
v_file_io_now AS (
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
),
v_module_health_now AS (
    WITH ref AS (SELECT max(collect_time) AS as_of FROM collector_health
    ), th AS (
        SELECT * FROM (VALUES ('GLOBAL_STATUS', 30), ('INSTANCE', 30), ('BUFFER_POOL', 30), ('SQL_DIGEST', 120),
                              ('INDEX_IO', 120), ('TABLE_LOCK', 120), ('FILE_IO', 120)) t(module, sec)
    ), h AS (
        SELECT * FROM (
            SELECT c.target_id, upper(c.module_name) AS module, c.collect_time, c.status, th.sec, ref.as_of,
                   row_number() OVER (PARTITION BY c.target_id, upper(c.module_name) ORDER BY c.collect_time DESC) AS rn
            FROM collector_health c JOIN th ON th.module = upper(c.module_name), ref
            WHERE c.collect_time <= ref.as_of)
        WHERE rn = 1
    ), lists AS (
        SELECT target_id,
               nullif(string_agg(module, ',' ORDER BY module) FILTER (WHERE status = 'FAIL'), '') AS failed_modules,
               nullif(string_agg(module, ',' ORDER BY module)
                      FILTER (WHERE status <> 'SKIP' AND collect_time < as_of - to_seconds(sec)), '') AS stale_modules
        FROM h GROUP BY target_id
    ), g AS (
        SELECT c.target_id, max(c.collect_time) AS g
        FROM collector_health c, ref
        WHERE upper(c.module_name) = 'GLOBAL_STATUS' AND c.status = 'OK' AND c.collect_time <= ref.as_of
        GROUP BY c.target_id
    ), targets AS (SELECT DISTINCT target_id FROM status_counters)
    SELECT t.target_id, l.failed_modules, l.stale_modules,
           CASE WHEN g.g IS NULL THEN 'NO_DATA' WHEN (epoch_us(ref.as_of) - epoch_us(g.g)) / 1e6 > 60 THEN 'STALE'
                ELSE 'FRESH' END AS data_freshness,
           CAST(greatest(0, round((epoch_us(ref.as_of) - epoch_us(g.g)) / 1e6)) AS BIGINT) AS data_age_sec
    FROM targets t CROSS JOIN ref LEFT JOIN lists l ON l.target_id = t.target_id LEFT JOIN g ON g.target_id = t.target_id
),
v_ingest_target_capability AS (
    WITH cap AS (
        SELECT target_id, collect_time,
               CASE WHEN upper(max(value) FILTER (WHERE scope = 'variable' AND lower(name) = 'performance_schema')) IN ('ON', '1')
                    THEN 'Y' ELSE 'N' END AS performance_schema_yn,
               CASE WHEN bool_or(scope = 'consumer' AND lower(name) = 'statements_digest' AND upper(value) = 'YES')
                    THEN 'Y' ELSE 'N' END AS ps_statements_digest_yn,
               CASE WHEN bool_or(scope = 'consumer' AND lower(name) = 'events_statements_current' AND upper(value) = 'YES')
                    THEN 'Y' ELSE 'N' END AS ps_statements_current_yn,
               CASE WHEN bool_or(scope = 'consumer' AND lower(name) = 'events_waits_current' AND upper(value) = 'YES')
                    THEN 'Y' ELSE 'N' END AS ps_waits_yn,
               CASE WHEN bool_or(scope = 'consumer' AND lower(name) = 'events_stages_current' AND upper(value) = 'YES')
                    THEN 'Y' ELSE 'N' END AS ps_io_yn,
               CASE WHEN upper(max(value) FILTER (WHERE scope = 'variable' AND lower(name) = 'slow_query_log')) IN ('ON', '1')
                    THEN 'Y' ELSE 'N' END AS slow_log_enabled_yn,
               max(value) FILTER (WHERE scope = 'variable' AND lower(name) = 'log_output') AS slow_log_output,
               CASE WHEN upper(max(value) FILTER (WHERE scope = 'variable' AND lower(name) = 'log_output')) LIKE '%TABLE%'
                    THEN 'Y' ELSE 'N' END AS slow_log_table_yn,
               max(CASE WHEN regexp_matches(value, '^-?[0-9]+(\.[0-9]+)?$') THEN TRY_CAST(value AS DECIMAL(38, 6)) END)
                 FILTER (WHERE scope = 'variable' AND lower(name) = 'long_query_time') AS slow_log_query_time,
               max(value) FILTER (WHERE scope = 'variable' AND lower(name) = 'version') AS server_version
        FROM setting_snapshots GROUP BY target_id, collect_time
    )
    SELECT target_id, collect_time, performance_schema_yn, ps_statements_digest_yn, ps_statements_current_yn, ps_waits_yn,
           ps_io_yn,
           CASE WHEN performance_schema_yn = 'Y' AND ps_statements_digest_yn = 'Y' AND ps_statements_current_yn = 'Y'
                THEN 'Y' ELSE 'N' END AS digest_capable_yn,
           CASE WHEN performance_schema_yn = 'Y' THEN 'ENHANCED' ELSE 'BASIC' END AS collection_mode,
           slow_log_enabled_yn, slow_log_output, slow_log_table_yn, slow_log_query_time, server_version
    FROM cap
),
risks AS (
    SELECT target_id, 'WORKLOAD' AS domain, risk_level FROM v_workload_now
    UNION ALL SELECT target_id, 'SESSION', risk_level FROM v_active_session_now
    UNION ALL SELECT target_id, 'SESSION', risk_level FROM v_processlist_now
    UNION ALL SELECT target_id, 'TRX', risk_level FROM v_innodb_trx_now
    UNION ALL SELECT target_id, 'LOCK', risk_level FROM v_lock_tree_now
    UNION ALL SELECT target_id, 'BUFPOOL', risk_level FROM v_buffer_pool_now
    UNION ALL SELECT target_id, 'TBLLOCK', risk_level FROM v_table_lock_now
    UNION ALL SELECT target_id, 'SQL', risk_level FROM v_top_sql_now
    UNION ALL SELECT target_id, 'INDEX', risk_level FROM v_index_io_now
    UNION ALL SELECT target_id, 'FILEIO', risk_level FROM v_file_io_now
), roll AS (
    SELECT target_id, count(*) FILTER (WHERE risk_level = 'CRITICAL') AS cc,
           count(*) FILTER (WHERE risk_level = 'WARNING') AS wc,
           count(DISTINCT domain) FILTER (WHERE risk_level = 'CRITICAL') AS cd,
           count(DISTINCT domain) FILTER (WHERE risk_level = 'WARNING') AS wd
    FROM risks GROUP BY target_id
), sess AS (
    SELECT target_id, count(*) AS n FROM (SELECT target_id FROM v_active_session_now
                                          UNION ALL SELECT target_id FROM v_processlist_now) GROUP BY target_id
), locks AS (SELECT target_id, count(*) AS n FROM v_lock_tree_now GROUP BY target_id
), cap AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY target_id ORDER BY collect_time DESC) AS rn
                   FROM v_ingest_target_capability) WHERE rn = 1
), targets AS (SELECT DISTINCT target_id FROM status_counters
), j AS (
    SELECT t.target_id, coalesce(r.cc, 0) AS cc, coalesce(r.wc, 0) AS wc, coalesce(r.cd, 0) AS cd,
           coalesce(r.wd, 0) AS wd, coalesce(s.n, 0) AS sn, coalesce(l.n, 0) AS ln, m.data_freshness,
           m.failed_modules, c.performance_schema_yn, c.collection_mode
    FROM targets t LEFT JOIN roll r ON r.target_id = t.target_id LEFT JOIN sess s ON s.target_id = t.target_id
    LEFT JOIN locks l ON l.target_id = t.target_id LEFT JOIN v_module_health_now m ON m.target_id = t.target_id
    LEFT JOIN cap c ON c.target_id = t.target_id
)
SELECT target_id, CAST(cc AS BIGINT) AS critical_count, CAST(wc AS BIGINT) AS warning_count,
       CAST(cd AS BIGINT) AS critical_domains, CAST(wd AS BIGINT) AS warning_domains,
       CASE WHEN cc > 0 THEN 'CRITICAL' WHEN wc > 0 THEN 'WARNING' ELSE 'NORMAL' END AS overall_status,
       CAST(sn AS BIGINT) AS active_sessions, CAST(ln AS BIGINT) AS lock_waits, data_freshness, failed_modules,
       performance_schema_yn,
       CASE WHEN data_freshness = 'NO_DATA' THEN 'NO_DATA' WHEN cc > 0 THEN 'CRITICAL'
            WHEN performance_schema_yn = 'N' THEN 'CONFIG'
            WHEN data_freshness <> 'FRESH' OR failed_modules IS NOT NULL THEN 'STALE'
            WHEN collection_mode = 'PARTIAL' THEN 'PARTIAL' WHEN wc > 0 THEN 'WARNING' ELSE 'NORMAL' END
         AS monitor_status
FROM j
