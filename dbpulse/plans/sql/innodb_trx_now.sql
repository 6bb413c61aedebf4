-- Open transactions of each target's newest transaction snapshot with type, idle flag, risk and reasons.
WITH src AS (SELECT *, CAST(trunc((epoch_us(collect_time) - epoch_us(trx_started)) / 1e6) AS BIGINT) AS age, CAST(trunc((epoch_us(collect_time) - epoch_us(trx_wait_started)) / 1e6) AS BIGINT) AS wt FROM session_snapshots WHERE trx_id IS NOT NULL AND trx_id <> 0)
, beat AS (SELECT target_id, max(collect_time) AS hb FROM status_counters GROUP BY target_id
), mine AS (SELECT target_id, max(collect_time) AS nt FROM src GROUP BY target_id
), kept AS (
    SELECT s.* FROM src s JOIN mine m ON s.target_id = m.target_id AND s.collect_time = m.nt
    JOIN beat b ON b.target_id = s.target_id
    WHERE m.nt >= b.hb - INTERVAL 8 SECOND
)
, f AS (SELECT *, coalesce(trx_rows_locked, 0) AS lk, coalesce(trx_rows_modified, 0) AS md,
               command = 'Sleep' AND age >= 60 AS idle FROM kept)
SELECT target_id, collect_time, trx_id, trx_state, age AS trx_age_sec, wt AS trx_wait_sec, command,
       CASE WHEN trx_state = 'LOCK WAIT' THEN 'LOCK_WAIT' WHEN age >= 1800 THEN 'LONG_TRX' WHEN lk >= 10000 THEN 'HEAVY_LOCK'
            WHEN md >= 10000 THEN 'HEAVY_MODIFY' ELSE 'NORMAL' END AS trx_type,
       CASE WHEN idle THEN 'Y' ELSE 'N' END AS idle_in_trx_yn,
       CASE WHEN trx_state = 'LOCK WAIT' AND wt >= 60 THEN 'CRITICAL' WHEN age >= 1800 THEN 'CRITICAL'
            WHEN trx_state = 'LOCK WAIT' THEN 'WARNING' WHEN age >= 300 THEN 'WARNING'
            WHEN lk >= 10000 OR md >= 10000 THEN 'WARNING' ELSE 'NORMAL' END AS risk_level,
       nullif(concat_ws(', ', CASE WHEN trx_state = 'LOCK WAIT' THEN 'LOCK_WAIT' END,
                        CASE WHEN age >= 300 THEN 'LONG_TRX_5MIN' END, CASE WHEN lk >= 10000 THEN 'ROWS_LOCKED_HIGH' END,
                        CASE WHEN md >= 10000 THEN 'ROWS_MODIFIED_HIGH' END, CASE WHEN idle THEN 'IDLE_IN_TRX' END), '')
         AS risk_reason
FROM f
