-- Per-instance buffer pool statistics under the metric table's names and types.
SELECT target_id, collect_time, pool_id, pool_size_pages, free_buffers, database_pages, old_database_pages,
       modified_database_pages, pending_reads, pending_flush_lru, pending_flush_list, number_pages_read_cum,
       number_pages_created_cum, number_pages_written_cum, number_pages_get_cum,
       CAST(round(hit_rate_per_1000, 6) AS DECIMAL(38, 6)) AS hit_rate_per_1000, pages_made_young_cum,
       pages_not_made_young_cum
FROM buffer_pools
