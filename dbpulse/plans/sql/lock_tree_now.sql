-- Blocker-to-waiter edges of each target's newest lock snapshot, marking root blockers and kill candidates.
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
