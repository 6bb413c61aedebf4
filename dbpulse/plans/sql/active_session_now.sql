-- Sessions of each target's newest active-session snapshot with long-running and lock flags, risk and reasons.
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
