-- Per target and lock snapshot: each blocking transaction, its waiters, longest wait and blocker session.
WITH lw AS (
    SELECT *, CAST(trunc((epoch_us(collect_time) - epoch_us(wait_started)) / 1e6) AS BIGINT) AS wait_sec FROM lock_waits
), b AS (
    SELECT target_id, collect_time, blocking_trx_id, count(DISTINCT waiting_trx_id) AS waiter_count,
           max(wait_sec) AS max_wait_sec
    FROM lw GROUP BY ALL
), st AS (
    SELECT b.target_id, b.collect_time,
           (SELECT max(s.collect_time) FROM session_snapshots s
            WHERE s.target_id = b.target_id AND s.collect_time <= b.collect_time) AS sess_time
    FROM (SELECT DISTINCT target_id, collect_time FROM b) b
), s1 AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY target_id, collect_time, trx_id ORDER BY processlist_id) AS rn
                   FROM session_snapshots WHERE trx_id IS NOT NULL) WHERE rn = 1
)
SELECT b.target_id, b.collect_time, b.blocking_trx_id, b.waiter_count, b.max_wait_sec, s.command AS blocker_command,
       CAST(trunc((epoch_us(b.collect_time) - epoch_us(s.trx_started)) / 1e6) AS BIGINT) AS blocker_trx_age_sec,
       s.user_name AS blocker_user
FROM b JOIN st ON st.target_id = b.target_id AND st.collect_time = b.collect_time
LEFT JOIN s1 s ON s.target_id = b.target_id AND s.collect_time = st.sess_time AND s.trx_id = b.blocking_trx_id
