-- Indexes of the newest snapshot that were never read, with the writes spent on them.
WITH io AS (
    SELECT DISTINCT ON (target_id, object_schema, table_name, index_name, collect_time) * FROM object_wait_stats WHERE source = 'index_io'
), newest AS (SELECT target_id, max(collect_time) AS t FROM io GROUP BY ALL
), steps AS (
    SELECT *, lag(count_read_cum) OVER w AS r, lag(count_write_cum) OVER w AS wr
    FROM io WHERE upper(index_name) <> 'PRIMARY' AND lower(object_schema) NOT IN ('mysql', 'performance_schema', 'information_schema', 'sys')
    WINDOW w AS (PARTITION BY target_id, object_schema, table_name, index_name ORDER BY collect_time)
)
SELECT s.target_id, object_schema, table_name, index_name,
       sum(CASE WHEN count_write_cum < wr THEN count_write_cum ELSE count_write_cum - wr END) AS write_count,
       min(collect_time) AS first_seen, max(collect_time) AS last_seen
FROM steps s JOIN newest n ON n.target_id = s.target_id
GROUP BY ALL
HAVING count(*) > 1 AND max(collect_time) = max(n.t)
   AND sum(CASE WHEN count_read_cum < r THEN count_read_cum ELSE count_read_cum - r END) = 0
