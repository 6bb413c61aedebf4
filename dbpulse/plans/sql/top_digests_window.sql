-- Per target, the ten statement digests with the most elapsed time over the whole history.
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
, pairs AS (
    SELECT target_id, schema_name, digest, collect_time, lag(collect_time) OVER w AS pt,
           greatest(cnt - lag(cnt) OVER w, 0) AS d_cnt, greatest(tmr - lag(tmr) OVER w, 0) AS d_tmr
    FROM dg WINDOW w AS (PARTITION BY target_id, schema_name, digest ORDER BY collect_time)
), d AS (SELECT * FROM pairs WHERE pt IS NOT NULL AND (epoch_us(collect_time) - epoch_us(pt)) / 1e6 <= 120
), a AS (
    SELECT target_id, schema_name, digest, sum(d_cnt) AS n, sum(d_tmr) AS t FROM d GROUP BY ALL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY target_id ORDER BY t DESC, schema_name, digest) AS rank FROM a
), txt AS (
    SELECT target_id, schema_name, digest, digest_text FROM (
        SELECT *, row_number() OVER (PARTITION BY target_id, schema_name, digest
                                     ORDER BY collect_time DESC, last_seen DESC) AS rn
        FROM (SELECT target_id,
                     nullif(regexp_replace(CASE WHEN schema_name IS NULL OR schema_name = '' THEN '(global)'
                                                ELSE schema_name END, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS schema_name,
                     nullif(regexp_replace(digest, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS digest,
                     nullif(regexp_replace(digest_text, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS digest_text,
                     collect_time, last_seen
              FROM digest_texts WHERE digest IS NOT NULL)) WHERE rn = 1
)
SELECT r.target_id, r.rank, r.schema_name, r.digest, CAST(r.n AS DECIMAL(20, 0)) AS exec_count,
       round(CAST(r.t AS DOUBLE) / 1e9, 3) AS total_elapsed_ms,
       round(CAST(r.t AS DOUBLE) / 1e9 / nullif(CAST(r.n AS DOUBLE), 0), 3) AS avg_elapsed_ms, txt.digest_text
FROM r LEFT JOIN txt ON txt.target_id = r.target_id AND txt.schema_name = r.schema_name AND txt.digest = r.digest
WHERE r.rank <= 10
