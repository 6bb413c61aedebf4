WITH seen AS (
  SELECT target_id, trx_id, arg_max(user_name, (collect_time, -processlist_id)) AS user_name, min(trx_started) AS trx_started,
         max(collect_time) AS last_seen, max(trx_rows_locked) AS peak_rows_locked, max(trx_rows_modified) AS peak_rows_modified,
         100.0::DOUBLE * count(*) FILTER (command = 'Sleep') / count(*) AS idle_pct
  FROM session_snapshots WHERE trx_id IS NOT NULL AND trx_id <> 0 GROUP BY ALL
), waits AS (
  SELECT DISTINCT target_id, blocking_trx_id AS trx_id, waiting_trx_id AS w, collect_time FROM lock_waits WHERE waiting_trx_id <> blocking_trx_id
), blocked AS (
  SELECT target_id, trx_id, count(DISTINCT w) AS n,
         (SELECT max(c) FROM (SELECT count(*) AS c FROM waits b WHERE b.target_id = a.target_id AND b.trx_id = a.trx_id GROUP BY b.collect_time)) AS most
  FROM waits a GROUP BY target_id, trx_id
)
SELECT target_id, trx_id, user_name, trx_started, last_seen,
       CASE WHEN trx_started IS NOT NULL THEN greatest((epoch_us(last_seen) - epoch_us(trx_started)) / 1e6, 0) END AS duration_sec,
       peak_rows_locked, peak_rows_modified, idle_pct, coalesce(n, 0) AS blocked_trx_count, coalesce(most, 0) AS max_waiters
FROM seen LEFT JOIN blocked USING (target_id, trx_id)
