-- Cumulative statement-digest counters per snapshot with a default schema label and without empty digests.
SELECT DISTINCT ON (target_id, collect_time, schema_name, digest) *
FROM (SELECT target_id, collect_time,
             CASE WHEN schema_name IS NULL OR schema_name = '' THEN '(global)' ELSE schema_name END AS schema_name, digest,
             CAST(count_star_cum AS DECIMAL(20, 0)) AS count_star_cum,
             CAST(sum_timer_wait_ps_cum AS DECIMAL(20, 0)) AS sum_timer_wait_ps_cum,
             CAST(max_timer_wait_ps AS DECIMAL(20, 0)) AS max_timer_wait_ps,
             CAST(sum_lock_time_ps_cum AS DECIMAL(20, 0)) AS sum_lock_time_ps_cum,
             CAST(sum_rows_examined_cum AS DECIMAL(20, 0)) AS sum_rows_examined_cum,
             CAST(sum_rows_sent_cum AS DECIMAL(20, 0)) AS sum_rows_sent_cum,
             CAST(sum_rows_affected_cum AS DECIMAL(20, 0)) AS sum_rows_affected_cum,
             CAST(sum_created_tmp_disk_tables_cum AS DECIMAL(20, 0)) AS sum_created_tmp_disk_tables_cum,
             CAST(sum_no_index_used_cum AS DECIMAL(20, 0)) AS sum_no_index_used_cum,
             CAST(sum_errors_cum AS DECIMAL(20, 0)) AS sum_errors_cum, first_seen, last_seen
      FROM digest_stats WHERE digest IS NOT NULL AND count_star_cum > 0)
