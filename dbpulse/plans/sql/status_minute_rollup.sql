WITH vals AS (
  SELECT target_id, lower(variable_name) AS variable_name, collect_time, max(variable_value::DECIMAL(38,6)) AS v FROM status_counters
  WHERE regexp_full_match(variable_value, '-?[0-9]+(\.[0-9]+)?') GROUP BY ALL
), rises AS (
  SELECT *, date_trunc('minute', collect_time) AS minute, greatest(v - lag(v) OVER (PARTITION BY target_id, variable_name ORDER BY collect_time), 0) AS rise FROM vals
), newest AS (SELECT target_id, date_trunc('minute', max(collect_time)) AS open_minute FROM status_counters GROUP BY 1)
SELECT target_id, variable_name, minute, count(*) AS samples, min(v) AS min_value, max(v) AS max_value, avg(v) AS avg_value,
       arg_max(v, collect_time) AS last_value, sum(CASE WHEN rise IS NULL THEN 0 ELSE rise END)::DECIMAL(38,6) AS increase
FROM rises JOIN newest USING (target_id) WHERE minute < open_minute GROUP BY target_id, variable_name, minute
