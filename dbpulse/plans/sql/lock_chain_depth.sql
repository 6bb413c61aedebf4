-- Everyone who waits for each root blocker of a lock snapshot, directly or through others.
WITH RECURSIVE edges AS (
    SELECT DISTINCT target_id, collect_time, blocking_trx_id AS b, waiting_trx_id AS w
    FROM lock_waits WHERE waiting_trx_id <> blocking_trx_id
), roots AS (
    SELECT DISTINCT target_id, collect_time, b FROM edges e
    WHERE NOT EXISTS (SELECT 1 FROM edges x WHERE x.target_id = e.target_id AND x.collect_time = e.collect_time AND x.w = e.b)
), paths AS (
    SELECT e.target_id, e.collect_time, e.b AS root, e.w, 1 AS depth, e.b AS nxt, [e.b, e.w] AS path
    FROM edges e JOIN roots r ON r.target_id = e.target_id AND r.collect_time = e.collect_time AND r.b = e.b
    UNION ALL
    SELECT p.target_id, p.collect_time, p.root, e.w, p.depth + 1, e.b, list_append(p.path, e.w)
    FROM paths p JOIN edges e ON e.target_id = p.target_id AND e.collect_time = p.collect_time AND e.b = p.w
    WHERE NOT list_contains(p.path, e.w)
), best AS (
    SELECT * FROM paths QUALIFY row_number() OVER (PARTITION BY target_id, collect_time, root, w ORDER BY depth, nxt) = 1
)
SELECT target_id, collect_time, root AS root_trx_id, w AS waiting_trx_id, depth, nxt AS next_trx_id,
       count(*) OVER g AS total_waiters, max(depth) OVER g AS chain_depth
FROM best WINDOW g AS (PARTITION BY target_id, collect_time, root)
