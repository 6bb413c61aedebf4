-- Per target and digest snapshot: statement statistics of the heavy recent key set plus running statements.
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
, heavy AS (
    SELECT target_id, collect_time, schema_name, digest FROM (
        SELECT *, row_number() OVER (PARTITION BY target_id, collect_time ORDER BY tmr DESC, schema_name, digest) AS rk
        FROM dg WHERE last_seen >= collect_time - INTERVAL 5 MINUTE) WHERE rk <= 150
), st AS (
    SELECT d.target_id, d.collect_time,
           (SELECT max(s.collect_time) FROM session_snapshots s
            WHERE s.target_id = d.target_id AND s.collect_time <= d.collect_time) AS sess_time
    FROM (SELECT DISTINCT target_id, collect_time FROM dg) d
), act AS (
    SELECT st.target_id, st.collect_time,
           CASE WHEN s.db_name IS NULL OR s.db_name = '' THEN '(global)' ELSE s.db_name END AS schema_name, s.digest
    FROM st JOIN session_snapshots s ON s.target_id = st.target_id AND s.collect_time = st.sess_time
    WHERE s.digest IS NOT NULL
), ks AS (SELECT * FROM heavy UNION SELECT * FROM act)
SELECT dg.target_id, dg.collect_time, dg.schema_name, dg.digest, dg.cnt AS count_star_cum,
       dg.tmr AS sum_timer_wait_ps_cum, dg.last_seen
FROM dg WHERE EXISTS (SELECT 1 FROM ks WHERE ks.target_id = dg.target_id AND ks.collect_time = dg.collect_time
                                           AND ks.schema_name = dg.schema_name AND ks.digest = dg.digest)
