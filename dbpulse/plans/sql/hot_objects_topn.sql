-- Per target and index I/O snapshot, objects ranking in the top 100 by any of four cumulative measures.
WITH ix AS (
    SELECT * FROM object_wait_stats
    WHERE source = 'index_io' AND count_star_cum > 0
      AND lower(object_schema) NOT IN ('mysql', 'performance_schema', 'information_schema', 'sys')
), r AS (
    SELECT target_id, collect_time, object_schema, table_name, index_name,
           row_number() OVER (PARTITION BY target_id, collect_time ORDER BY count_read_cum DESC NULLS LAST,
                              object_schema, table_name, index_name NULLS LAST) AS rank_read,
           row_number() OVER (PARTITION BY target_id, collect_time ORDER BY count_write_cum DESC NULLS LAST,
                              object_schema, table_name, index_name NULLS LAST) AS rank_write,
           row_number() OVER (PARTITION BY target_id, collect_time ORDER BY sum_timer_wait_ps_cum DESC NULLS LAST,
                              object_schema, table_name, index_name NULLS LAST) AS rank_wait,
           row_number() OVER (PARTITION BY target_id, collect_time ORDER BY count_fetch_cum DESC NULLS LAST,
                              object_schema, table_name, index_name NULLS LAST) AS rank_fetch
    FROM ix
)
SELECT * FROM r WHERE rank_read <= 100 OR rank_write <= 100 OR rank_wait <= 100 OR rank_fetch <= 100
