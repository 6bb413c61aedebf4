-- Per target, statement digests ranked by elapsed time between the two newest digest snapshots.
WITH dg AS (
    SELECT DISTINCT ON (target_id, collect_time, schema_name, digest) *
    FROM (SELECT target_id, collect_time,
                 CASE WHEN schema_name IS NULL OR schema_name = '' THEN '(global)' ELSE schema_name END AS schema_name,
                 digest,
                 CAST(count_star_cum AS DECIMAL(20, 0)) AS cnt, CAST(sum_timer_wait_ps_cum AS DECIMAL(20, 0)) AS tmr,
                 CAST(sum_lock_time_ps_cum AS DECIMAL(20, 0)) AS lck,
                 CAST(sum_rows_examined_cum AS DECIMAL(20, 0)) AS exam,
                 CAST(sum_rows_sent_cum AS DECIMAL(20, 0)) AS sent,
                 CAST(sum_no_index_used_cum AS DECIMAL(20, 0)) AS noidx,
                 first_seen, last_seen
          FROM digest_stats WHERE digest IS NOT NULL AND count_star_cum > 0)
)
, win AS (
    SELECT *, max(collect_time) OVER (PARTITION BY target_id) AS newest FROM dg
), w3 AS (SELECT * FROM win WHERE collect_time >= newest - INTERVAL 3 MINUTE
), pairs AS (
    SELECT target_id, schema_name, digest, collect_time, newest, lag(collect_time) OVER w AS pt,
           greatest(cnt - lag(cnt) OVER w, 0) AS d_cnt, greatest(tmr - lag(tmr) OVER w, 0) AS d_tmr,
           greatest(lck - lag(lck) OVER w, 0) AS d_lck, greatest(exam - lag(exam) OVER w, 0) AS d_exam,
           greatest(sent - lag(sent) OVER w, 0) AS d_sent, greatest(noidx - lag(noidx) OVER w, 0) AS d_noidx
    FROM w3 WINDOW w AS (PARTITION BY target_id, schema_name, digest ORDER BY collect_time)
), kept AS (
    SELECT *, CAST(d_tmr AS DOUBLE) / nullif(CAST(d_cnt AS DOUBLE), 0) / 1e9 AS avg_ms,
           CAST(d_exam AS DOUBLE) / nullif(CAST(d_cnt AS DOUBLE), 0) AS avg_exam,
           CAST(d_exam AS DOUBLE) / nullif(CAST(d_sent AS DOUBLE), 0) AS per_sent
    FROM pairs
    WHERE collect_time = newest AND pt IS NOT NULL AND (epoch_us(collect_time) - epoch_us(pt)) / 1e6 <= 120
      AND d_cnt > 0
), txt AS (
    SELECT target_id, schema_name, digest, digest_text, sql_type FROM (
        SELECT *, row_number() OVER (PARTITION BY target_id, schema_name, digest
                                     ORDER BY collect_time DESC, last_seen DESC) AS rn
        FROM (SELECT target_id,
                     nullif(regexp_replace(CASE WHEN schema_name IS NULL OR schema_name = '' THEN '(global)'
                                                ELSE schema_name END, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS schema_name,
                     nullif(regexp_replace(digest, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS digest,
                     nullif(regexp_replace(digest_text, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS digest_text,
                     collect_time, last_seen
              FROM digest_texts WHERE digest IS NOT NULL) t0) t1
    CROSS JOIN LATERAL (SELECT CASE
             WHEN upper(digest_text) LIKE 'SELECT%' THEN 'SELECT' WHEN upper(digest_text) LIKE 'INSERT%' THEN 'INSERT'
             WHEN upper(digest_text) LIKE 'UPDATE%' THEN 'UPDATE' WHEN upper(digest_text) LIKE 'DELETE%' THEN 'DELETE'
             WHEN upper(digest_text) LIKE 'CALL%' THEN 'CALL' WHEN upper(digest_text) LIKE 'REPLACE%' THEN 'REPLACE'
             ELSE 'ETC' END AS sql_type)
    WHERE rn = 1
)
SELECT k.target_id, k.schema_name, k.digest, k.collect_time,
       row_number() OVER (PARTITION BY k.target_id ORDER BY k.d_tmr DESC, k.schema_name, k.digest) AS rank_elapsed,
       k.d_cnt AS delta_count, round(CAST(k.d_tmr AS DOUBLE) / 1e9, 2) AS elapsed_ms_total,
       round(k.avg_ms, 3) AS avg_elapsed_ms, round(CAST(k.d_lck AS DOUBLE) / 1e9, 3) AS lock_ms_total,
       round(k.avg_exam, 0) AS avg_rows_examined, round(k.per_sent, 1) AS rows_examined_per_sent,
       CASE WHEN k.avg_ms >= 1000 OR k.avg_exam >= 1e7 THEN 'CRITICAL'
            WHEN k.avg_ms >= 100 OR k.d_noidx > 0 OR k.per_sent >= 1000 OR k.avg_exam >= 1e6 THEN 'WARNING'
            ELSE 'NORMAL' END AS risk_level,
       t.digest_text, t.sql_type
FROM kept k LEFT JOIN txt t ON t.target_id = k.target_id AND t.schema_name = k.schema_name AND t.digest = k.digest
