-- Typed global-status rows: whitelisted names, numeric parse, category.
WITH src AS (
    SELECT DISTINCT ON (target_id, collect_time, variable_name)
           target_id, collect_time, variable_name, variable_value
    FROM status_counters
), cat AS (
    SELECT *,
           CASE
             WHEN upper(variable_name) IN ('CONNECTIONS', 'ABORTED_CONNECTS', 'ABORTED_CLIENTS', 'MAX_USED_CONNECTIONS',
                                           'THREADS_CONNECTED', 'THREADS_RUNNING', 'THREADS_CACHED', 'THREADS_CREATED')
               THEN 'CONNECTION'
             WHEN upper(variable_name) IN ('QUESTIONS', 'QUERIES', 'SLOW_QUERIES', 'COM_SELECT', 'COM_INSERT', 'COM_UPDATE',
                                           'COM_DELETE', 'COM_COMMIT', 'COM_ROLLBACK') THEN 'SQL'
             WHEN upper(variable_name) IN ('BYTES_RECEIVED', 'BYTES_SENT') THEN 'NETWORK'
             WHEN upper(variable_name) IN ('OPEN_TABLES', 'OPENED_TABLES') THEN 'TABLE_CACHE'
             WHEN upper(variable_name) IN ('CREATED_TMP_TABLES', 'CREATED_TMP_DISK_TABLES', 'CREATED_TMP_FILES') THEN 'TEMP'
             WHEN upper(variable_name) IN ('HANDLER_READ_KEY', 'HANDLER_READ_RND_NEXT', 'HANDLER_WRITE', 'HANDLER_UPDATE',
                                           'HANDLER_DELETE') THEN 'HANDLER'
             WHEN upper(variable_name) IN ('INNODB_BUFFER_POOL_READ_REQUESTS', 'INNODB_BUFFER_POOL_READS',
                                           'INNODB_BUFFER_POOL_WRITE_REQUESTS', 'INNODB_BUFFER_POOL_PAGES_TOTAL',
                                           'INNODB_BUFFER_POOL_PAGES_DATA', 'INNODB_BUFFER_POOL_PAGES_DIRTY',
                                           'INNODB_BUFFER_POOL_PAGES_FREE') THEN 'INNODB_BUFFER'
             WHEN upper(variable_name) IN ('INNODB_DATA_READ', 'INNODB_DATA_WRITTEN', 'INNODB_DATA_FSYNCS',
                                           'INNODB_OS_LOG_WRITTEN', 'INNODB_LOG_WAITS') THEN 'INNODB_IO'
             WHEN upper(variable_name) IN ('INNODB_ROWS_READ', 'INNODB_ROWS_INSERTED', 'INNODB_ROWS_UPDATED',
                                           'INNODB_ROWS_DELETED', 'INNODB_ROW_LOCK_WAITS', 'INNODB_ROW_LOCK_TIME',
                                           'INNODB_ROW_LOCK_CURRENT_WAITS') THEN 'INNODB_ROW'
           END AS variable_category
    FROM src
)
SELECT target_id, collect_time, variable_name, variable_value,
       CASE WHEN regexp_matches(variable_value, '^-?[0-9]+(\.[0-9]+)?$')
            THEN TRY_CAST(variable_value AS DECIMAL(38, 6)) END AS variable_value_num,
       CASE WHEN regexp_matches(variable_value, '^-?[0-9]+(\.[0-9]+)?$') THEN 'Y' ELSE 'N' END AS is_numeric_yn,
       variable_category
FROM cat
WHERE variable_category IS NOT NULL
