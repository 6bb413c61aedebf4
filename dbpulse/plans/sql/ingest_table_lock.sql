-- Per-table lock wait counters of application schemas.
SELECT target_id, collect_time, object_schema, table_name,
       CAST(count_star_cum AS DECIMAL(20, 0)) AS count_star_cum, sum_timer_wait_ps_cum,
       CAST(count_read_cum AS DECIMAL(20, 0)) AS count_read_cum, sum_timer_read_ps_cum,
       CAST(count_write_cum AS DECIMAL(20, 0)) AS count_write_cum, sum_timer_write_ps_cum
FROM object_wait_stats
WHERE source = 'table_lock' AND count_star_cum > 0
  AND lower(object_schema) NOT IN ('mysql', 'performance_schema', 'information_schema', 'sys')
