-- Open transactions per snapshot with their age, lock-wait time and the owning session's statement.
SELECT target_id, collect_time, trx_id, trx_state, trx_started,
       CAST(trunc((epoch_us(collect_time) - epoch_us(trx_started)) / 1e6) AS BIGINT) AS trx_age_sec, trx_wait_started,
       CAST(trunc((epoch_us(collect_time) - epoch_us(trx_wait_started)) / 1e6) AS BIGINT) AS trx_wait_sec,
       processlist_id AS trx_mysql_thread_id, trx_rows_locked, trx_rows_modified, trx_isolation_level, user_name, host,
       db_name, command, time_sec AS process_time_sec, sql_text AS sql_text_sample,
       sha256(coalesce(sql_text, '')) AS sql_text_hash
FROM session_snapshots WHERE trx_id IS NOT NULL AND trx_id <> 0
