-- Per target and session snapshot: sessions, running statements, idle sessions and longest running statement.
SELECT target_id, collect_time, count(*) AS active_sessions,
       count(*) FILTER (WHERE command <> 'Sleep') AS running_queries,
       count(*) FILTER (WHERE command = 'Sleep') AS idle_sessions,
       max(time_sec) FILTER (WHERE command <> 'Sleep') AS longest_query_sec
FROM session_snapshots GROUP BY target_id, collect_time
