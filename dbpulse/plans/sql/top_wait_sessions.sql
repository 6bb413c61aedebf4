-- Per target, snapshot and wait class, the five sessions waiting longest.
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
, r AS (
    SELECT *, row_number() OVER (PARTITION BY target_id, collect_time, wait_class
                                 ORDER BY time_sec DESC, lock_time_ms DESC NULLS LAST, processlist_id) AS wait_rank
    FROM act WHERE wait_class IS NOT NULL
)
SELECT target_id, collect_time, wait_class, wait_rank, processlist_id, user_name, wait_event, time_sec
FROM r WHERE wait_rank <= 5
