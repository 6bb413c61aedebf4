-- File I/O counters per instrument with a file category derived from the instrument name.
SELECT target_id, collect_time, event_name,
       CASE WHEN lower(event_name) LIKE 'wait/io/file/innodb/innodb_data_file%' THEN 'DATA'
            WHEN lower(event_name) LIKE 'wait/io/file/innodb/innodb_log_file%' THEN 'LOG'
            WHEN lower(event_name) LIKE 'wait/io/file/innodb/innodb_temp%' THEN 'TEMP'
            WHEN lower(event_name) LIKE 'wait/io/file/sql/binlog%' THEN 'BINLOG'
            WHEN lower(event_name) LIKE 'wait/io/file/sql/relaylog%' THEN 'RELAYLOG'
            WHEN lower(event_name) LIKE '%temp%' OR lower(event_name) LIKE '%tmp%' THEN 'TEMP'
            ELSE 'OTHER' END AS file_category,
       CAST(count_star_cum AS DECIMAL(20, 0)) AS count_star_cum, CAST(count_read_cum AS DECIMAL(20, 0)) AS count_read_cum,
       sum_timer_read_ps_cum, sum_bytes_read_cum, CAST(count_write_cum AS DECIMAL(20, 0)) AS count_write_cum,
       sum_timer_write_ps_cum, sum_bytes_write_cum, CAST(count_misc_cum AS DECIMAL(20, 0)) AS count_misc_cum,
       sum_timer_misc_ps_cum, sum_timer_wait_ps_cum
FROM file_io WHERE lower(event_name) LIKE 'wait/io/file/%' AND count_star_cum > 0
