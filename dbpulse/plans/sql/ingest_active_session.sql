-- Active sessions per snapshot with wait class and statement hash, keeping sessions that wait or are not sleeping.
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
SELECT target_id, collect_time, thread_id, processlist_id, user_name, host, db_name, command, wait_event, wait_class, proc_state, time_sec, digest, sql_text AS sql_text_sample, sha256(coalesce(sql_text, '')) AS sql_text_hash, lock_time_ms, rows_examined, rows_sent FROM act
