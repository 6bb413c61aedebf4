-- Non-sleeping connections per snapshot with a hash of the running statement text.
SELECT target_id, collect_time, processlist_id AS id, user_name, host, db_name, command, time_sec, time_ms, proc_state,
       sql_text AS info, sha256(coalesce(sql_text, '')) AS info_hash, rows_examined AS examined_rows
FROM session_snapshots WHERE command <> 'Sleep'
