-- Lock-wait edges per snapshot with an edge key hash, wait seconds and statement hashes of both sides.
SELECT target_id, collect_time,
       sha256(concat_ws('|', CAST(waiting_trx_id AS VARCHAR), CAST(blocking_trx_id AS VARCHAR), requested_lock_id,
                        blocking_lock_id)) AS wait_key_hash,
       waiting_trx_id, blocking_trx_id, wait_started,
       CAST(trunc((epoch_us(collect_time) - epoch_us(wait_started)) / 1e6) AS BIGINT) AS wait_sec, waiting_thread_id,
       waiting_user, sha256(coalesce(waiting_sql, '')) AS waiting_sql_hash, waiting_sql AS waiting_sql_sample,
       blocking_thread_id, blocking_user, sha256(coalesce(blocking_sql, '')) AS blocking_sql_hash,
       blocking_sql AS blocking_sql_sample, lock_object, concat_ws('/', lock_type, lock_mode) AS lock_type_summary
FROM lock_waits
