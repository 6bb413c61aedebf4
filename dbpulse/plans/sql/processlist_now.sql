-- Connections of each target's newest processlist snapshot with a text-based lock heuristic, risk and data age.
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
