WITH deltas AS (
  SELECT target_id, sql_id, plan_hash_value AS plan, collect_time, greatest(executions_cum - lag(executions_cum) OVER w, 0) AS e, greatest(elapsed_us_cum - lag(elapsed_us_cum) OVER w, 0) AS t
  FROM (SELECT DISTINCT target_id, sql_id, child_number, plan_hash_value, collect_time, executions_cum, elapsed_us_cum FROM oracle_sql
        WHERE parsing_schema NOT IN ('SYS', 'SYSTEM', 'DBSNMP'))
  WINDOW w AS (PARTITION BY target_id, sql_id, child_number, plan_hash_value ORDER BY collect_time)
), plans AS (
  SELECT target_id, sql_id, plan, sum(e) AS n, sum(t) / sum(e) / 1000 AS ms, max(collect_time) FILTER (e > 0) AS ran FROM deltas GROUP BY ALL HAVING sum(e) > 0
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY target_id, sql_id ORDER BY ran DESC, plan) AS place FROM plans
), best AS (
  SELECT *, row_number() OVER (PARTITION BY target_id, sql_id ORDER BY ms, plan) AS rank FROM placed WHERE place > 1
)
SELECT c.target_id, c.sql_id, c.plan AS current_plan, c.n AS current_executions, c.ms AS current_avg_ms,
       b.plan AS best_plan, b.n AS best_executions, b.ms AS best_avg_ms, c.n * (c.ms - b.ms) / 1000 AS lost_sec
FROM placed c JOIN best b ON c.target_id = b.target_id AND c.sql_id = b.sql_id AND c.place = 1 AND b.rank = 1 WHERE c.ms > 2 * b.ms
