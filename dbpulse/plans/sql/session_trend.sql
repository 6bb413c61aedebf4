-- Gap-free 24-hour per-minute grid of average active sessions by activity class per target.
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
, ends AS (
    SELECT target_id, date_trunc('minute', max(collect_time)) AS e FROM status_counters GROUP BY target_id
), grid AS (
    SELECT target_id, unnest(generate_series(e - INTERVAL 24 HOUR, e - INTERVAL 1 MINUTE, INTERVAL 1 MINUTE))
             AS bucket_time, e
    FROM ends
), classes AS (
    SELECT unnest(['ON CPU', 'IO', 'LOCK', 'CONCURRENCY', 'OTHER']) AS activity_class
), counts AS (
    SELECT a.target_id, date_trunc('minute', a.collect_time) AS bucket_time,
           CASE WHEN wait_class IS NULL THEN 'ON CPU' WHEN wait_class IN ('IO_FILE', 'IO_TABLE', 'IO') THEN 'IO'
                WHEN wait_class = 'LOCK' THEN 'LOCK' WHEN wait_class IN ('MUTEX', 'RWLOCK', 'COND', 'SYNCH')
                THEN 'CONCURRENCY' ELSE 'OTHER' END AS activity_class,
           count(*) AS n
    FROM act a JOIN ends e ON a.target_id = e.target_id
    WHERE a.collect_time >= e.e - INTERVAL 24 HOUR AND a.collect_time < e.e
    GROUP BY ALL
)
SELECT g.target_id, g.bucket_time, c.activity_class, round(coalesce(n.n, 0) / 60.0, 2) AS avg_active_sessions
FROM grid g CROSS JOIN classes c
LEFT JOIN counts n ON n.target_id = g.target_id AND n.bucket_time = g.bucket_time AND n.activity_class = c.activity_class
