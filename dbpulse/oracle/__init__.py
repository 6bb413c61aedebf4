"""Transforms for Oracle-source snapshots (sessions, locks, segment and OS statistics).

Each function takes frames shaped like the source's dynamic views, already
landed with ``target_id`` and ``collect_time``, and computes the landed
dataset for many snapshots of many targets at once.
"""

from dbpulse.oracle.transforms import (
    ALERT_CRITICAL_CODES,
    ALERT_WARNING_CODES,
    LOCK_MODE_NAMES,
    SEGMENT_STATISTICS,
    active_sessions,
    active_sql_texts,
    alert_log_ingest,
    alert_log_rows,
    bind_captures,
    lock_session_pairs,
    os_cpu_stats,
    os_memory_stats,
    plan_key_set,
    plan_upsert,
    recovery_area_usage,
    redo_switch_intervals,
    segment_topn,
    tablespace_usage,
    undo_interval_upsert,
    undo_intervals,
)

__all__ = [
    "ALERT_CRITICAL_CODES", "ALERT_WARNING_CODES", "LOCK_MODE_NAMES", "SEGMENT_STATISTICS", "active_sessions",
    "active_sql_texts", "alert_log_ingest", "alert_log_rows", "bind_captures", "lock_session_pairs", "os_cpu_stats",
    "os_memory_stats", "plan_key_set", "plan_upsert", "recovery_area_usage", "redo_switch_intervals", "segment_topn",
    "tablespace_usage", "undo_interval_upsert", "undo_intervals",
]
