-- Lock waiting per table; each wait counts once, up to the newest snapshot that shows it.
WITH waits AS (
    SELECT target_id, lock_object, waiting_trx_id, requested_lock_id, wait_started, max(collect_time) AS seen,
           greatest((epoch_us(max(collect_time)) - epoch_us(wait_started)) / 1e6, 0) AS sec
    FROM lock_waits GROUP BY target_id, lock_object, waiting_trx_id, requested_lock_id, wait_started
), blockers AS (SELECT target_id, lock_object, count(DISTINCT blocking_trx_id) AS n FROM lock_waits GROUP BY ALL)
SELECT w.target_id, w.lock_object, count(*) AS wait_count, count(DISTINCT waiting_trx_id) AS waiting_trx_count,
       any_value(b.n) AS blocking_trx_count, sum(sec) AS total_wait_sec, max(sec) AS max_wait_sec,
       min(wait_started) AS first_wait, max(seen) AS last_seen
FROM waits w JOIN blockers b ON b.target_id = w.target_id AND b.lock_object = w.lock_object
GROUP BY w.target_id, w.lock_object
