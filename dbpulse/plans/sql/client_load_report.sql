WITH seen AS (
  SELECT *, regexp_replace(host, '^([^:]*):[0-9]+$', '\1') AS client_host, command NOT IN ('Sleep', 'Binlog Dump', 'Daemon') AS active FROM session_snapshots
), peaks AS (
  SELECT target_id, user_name, client_host, max(n) AS peak FROM (SELECT target_id, user_name, client_host, collect_time, count(*) FILTER (active) AS n FROM seen GROUP BY ALL) GROUP BY ALL
)
SELECT target_id, user_name, client_host, count(DISTINCT processlist_id) AS sessions, count(*) FILTER (active) AS active_sec,
       100.0 * count(*) FILTER (active) / nullif(sum(count(*) FILTER (active)) OVER (PARTITION BY target_id), 0) AS active_pct, any_value(peak) AS peak_active,
       count(*) FILTER (trx_state = 'LOCK WAIT') AS lock_wait_sec, count(*) FILTER (command = 'Sleep' AND trx_id <> 0) AS idle_in_trx_sec
FROM seen JOIN peaks USING (target_id, user_name, client_host) GROUP BY target_id, user_name, client_host
