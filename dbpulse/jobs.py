"""Runnable jobs: one function per query, each ``(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the raw telemetry tables as
``<name>.parquet``.  Every job reads whole tables and returns a lazy
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import inspect

from pyspark.sql import DataFrame, SparkSession

from dbpulse.operators.snapshots import global_max, latest_snapshot, newest_per_key
from dbpulse.oracle import history as oracle_history
from dbpulse.plans import collection, dimension, health, history, incidents, ingest, now, reports, trends
from dbpulse.session import fresh_output_dir
from dbpulse.sources.sinks import append_partitioned, read_partitioned, replace_days, write_copy_text
from dbpulse.sources.tables import Tables
from dbpulse.streaming import jobs as stream
from dbpulse.streaming.jobs import insert_if_absent


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def _land(spark: SparkSession, rows: DataFrame, name: str, time_col: str = "collect_time") -> DataFrame:
    """Append rows to a new metric table (partitioned by target and collect date) and read it back."""
    path = fresh_output_dir(spark, name)
    append_partitioned(rows, path, time_col)
    return read_partitioned(spark, path, rows.schema)


# ---- ingest -----------------------------------------------------------------

def ingest_global_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed global-status metric rows (whitelist, numeric parse, category)."""
    return _land(spark, ingest.global_status(_t(spark, data_dir).status_counters), "ingest-global-status")


def ingest_instance_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide instance card per status snapshot with the settings in force."""
    t = _t(spark, data_dir)
    return _land(spark, ingest.instance_status(t.status_counters, t.setting_snapshots), "ingest-instance-status")


def ingest_active_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active sessions per snapshot with wait class and statement hash."""
    return _land(spark, ingest.active_session(_t(spark, data_dir).session_snapshots), "ingest-active-session")


def ingest_processlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-sleeping connections per snapshot with a statement hash."""
    return _land(spark, ingest.processlist(_t(spark, data_dir).session_snapshots), "ingest-processlist")


def ingest_sql_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative statement-digest counters per snapshot."""
    return _land(spark, ingest.sql_digest(_t(spark, data_dir).digest_stats), "ingest-sql-digest")


def ingest_innodb_trx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open transactions per snapshot."""
    return _land(spark, ingest.innodb_trx(_t(spark, data_dir).session_snapshots), "ingest-innodb-trx")


def ingest_lock_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lock-wait edges per snapshot."""
    return _land(spark, ingest.lock_wait(_t(spark, data_dir).lock_waits), "ingest-lock-wait")


def ingest_index_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-index I/O wait counters of application schemas."""
    return _land(spark, ingest.index_io(_t(spark, data_dir).object_wait_stats), "ingest-index-io")


def ingest_table_lock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-table lock wait counters of application schemas."""
    return _land(spark, ingest.table_lock(_t(spark, data_dir).object_wait_stats), "ingest-table-lock")


def ingest_file_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """File I/O counters with a file category."""
    return _land(spark, ingest.file_io(_t(spark, data_dir).file_io), "ingest-file-io")


def ingest_buffer_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer-pool instance statistics."""
    return _land(spark, ingest.buffer_pool(_t(spark, data_dir).buffer_pools), "ingest-buffer-pool")


def ingest_variable_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Server settings with a numeric flag."""
    return _land(spark, ingest.variable_snapshot(_t(spark, data_dir).setting_snapshots), "ingest-variable-snapshot")


def ingest_target_capability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per settings snapshot: what each server can deliver."""
    return _land(spark, ingest.target_capability(_t(spark, data_dir).setting_snapshots), "ingest-target-capability")


def ingest_slow_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slow-log entries, each once, from the earliest re-read holding it."""
    path = fresh_output_dir(spark, "ingest-slow-log")
    rows = ingest.slow_log_events(_t(spark, data_dir).slow_log)
    insert_if_absent(spark, rows, path, ["target_id", "start_time", "sql_hash"], "start_time")
    return read_partitioned(spark, path, rows.schema)


def collection_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health row of every collection run: all modules gated, checked and landed."""
    return collection.collected_runs(spark, _t(spark, data_dir).get, fresh_output_dir(spark, "collection"))


def upsert_sql_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement-text dimension after all batches (a match overwrites every column)."""
    return _commit_dimension(spark, dimension.sql_text_dimension(_t(spark, data_dir).digest_texts), "sql-text")


def upsert_sql_text_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement-text dimension with the declared update list (first_seen kept)."""
    return _commit_dimension(spark, dimension.sql_text_dimension(_t(spark, data_dir).digest_texts,
                                                                 keep_first_seen=True), "sql-text-declared")


def _commit_dimension(spark: SparkSession, dim: DataFrame, name: str) -> DataFrame:
    """Write the dimension in one commit and read it back."""
    path = fresh_output_dir(spark, name)
    dim.write.parquet(path)
    return spark.read.parquet(path)


# ---- current state ----------------------------------------------------------

def workload_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest per-second workload rates per target."""
    return now.workload_now(_t(spark, data_dir).status_counters)


def active_session_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of the newest active-session snapshot per target."""
    t = _t(spark, data_dir)
    return now.active_session_now(ingest.active_session(t.session_snapshots), t.status_counters)


def processlist_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections of the newest processlist snapshot per target."""
    t = _t(spark, data_dir)
    return now.processlist_now(ingest.processlist(t.session_snapshots), t.status_counters,
                               global_max(t.status_counters, "collect_time"))


def top_sql_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement digests ranked by elapsed time in the newest interval."""
    t = _t(spark, data_dir)
    return now.top_sql_now(ingest.digest_rows(t.digest_stats), t.digest_texts)


def innodb_trx_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open transactions of the newest snapshot per target."""
    t = _t(spark, data_dir)
    return now.innodb_trx_now(ingest.innodb_trx(t.session_snapshots), t.status_counters)


def lock_tree_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocker-to-waiter edges of the newest lock snapshot per target."""
    t = _t(spark, data_dir)
    return now.lock_tree_now(ingest.lock_wait(t.lock_waits), t.status_counters)


def buffer_pool_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer-pool percentages of the newest snapshot per target and pool."""
    return now.buffer_pool_now(ingest.buffer_pool(_t(spark, data_dir).buffer_pools))


def index_io_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index I/O of the newest interval per target."""
    return now.index_io_now(ingest.index_io(_t(spark, data_dir).object_wait_stats))


def table_lock_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table lock waits of the newest interval per target."""
    return now.table_lock_now(ingest.table_lock(_t(spark, data_dir).object_wait_stats))


def file_io_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """File I/O of the newest interval per target and instrument."""
    return now.file_io_now(ingest.file_io(_t(spark, data_dir).file_io))


def instance_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest instance card per target."""
    t = _t(spark, data_dir)
    # Only each target's newest snapshot is carded: select it before the pivot and settings lookup.
    newest = latest_snapshot(t.status_counters)
    return now.instance_now(ingest.instance_status(newest, t.setting_snapshots),
                            global_max(t.status_counters, "collect_time"))


def variable_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key settings of the newest settings snapshot per target."""
    t = _t(spark, data_dir)
    return now.variable_now(ingest.variable_snapshot(t.setting_snapshots),
                            global_max(t.setting_snapshots, "collect_time"))


def slow_sql_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest 100 slow statements of the last hour per target."""
    t = _t(spark, data_dir)
    return now.slow_sql_now(ingest.slow_log_events(t.slow_log), global_max(t.slow_log, "start_time"))


# ---- trends -----------------------------------------------------------------

def workload_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target and closed minute over 24 hours: workload rates."""
    return trends.workload_trend(_t(spark, data_dir).status_counters)


def session_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled 24 h x activity-class grid of average active sessions."""
    t = _t(spark, data_dir)
    return trends.session_trend(ingest.active_session(t.session_snapshots), t.status_counters)


def buffer_pool_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target and closed minute: buffer-pool ratios and page rates."""
    return trends.buffer_pool_trend(ingest.buffer_pool(_t(spark, data_dir).buffer_pools))


def sql_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target and closed minute: statement executions and latency."""
    return trends.sql_trend(ingest.digest_rows(_t(spark, data_dir).digest_stats))


def file_io_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target and closed minute: file IOPS, throughput and latency."""
    return trends.file_io_trend(ingest.file_io(_t(spark, data_dir).file_io))


def table_lock_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target and closed minute: table lock waits."""
    return trends.table_lock_trend(ingest.table_lock(_t(spark, data_dir).object_wait_stats))


def os_resource_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last hour of host CPU and memory in 5-second buckets."""
    t = _t(spark, data_dir)
    return trends.os_resource_trend(t.host_samples, global_max(t.host_samples, "collect_time"))


def variable_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Setting changes per target within 30 days."""
    return trends.variable_drift(ingest.variable_snapshot(_t(spark, data_dir).setting_snapshots))


# ---- history ------------------------------------------------------------------

def status_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-history per-snapshot workload rates."""
    return history.status_rate_history(_t(spark, data_dir).status_counters)


def digest_delta_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-history per-interval digest deltas."""
    return history.digest_delta_history(ingest.sql_digest(_t(spark, data_dir).digest_stats))


def session_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session snapshot: counts of sessions, running and idle, longest statement."""
    return history.session_activity_counts(_t(spark, data_dir).session_snapshots)


def top_wait_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot and wait class, the five sessions waiting longest."""
    return history.top_wait_sessions(ingest.active_session(_t(spark, data_dir).session_snapshots))


def digest_keyset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest rows restricted to the heavy recent key set plus running statements."""
    t = _t(spark, data_dir)
    return history.digest_keyset_stats(ingest.sql_digest(t.digest_stats), t.session_snapshots)


def blocker_waiter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lock snapshot and blocker: waiters, longest wait, blocker session."""
    t = _t(spark, data_dir)
    return history.blocker_waiter_counts(ingest.lock_wait(t.lock_waits), t.session_snapshots)


def hot_objects_topn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per index I/O snapshot, objects in the top 100 by any of four measures."""
    return history.hot_objects_topn(ingest.index_io(_t(spark, data_dir).object_wait_stats))


def slow_log_literal_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target: statements differing only in literal values."""
    return history.slow_log_literal_groups(ingest.slow_log_events(_t(spark, data_dir).slow_log))


def top_digests_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target, the ten digests with the most elapsed time over the whole history."""
    t = _t(spark, data_dir)
    return history.top_digests_window(history.digest_delta_history(ingest.sql_digest(t.digest_stats)),
                                      t.digest_texts)


# ---- health and summary ---------------------------------------------------------

def capability_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """RUN or SKIP per target and collection module."""
    t = _t(spark, data_dir)
    return health.capability_gate(ingest.target_capability(t.setting_snapshots), t.collector_health,
                                  t.setting_snapshots, global_max(t.collector_health, "collect_time"))


def module_health_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed and stale collector modules and heartbeat freshness per target."""
    t = _t(spark, data_dir)
    return health.module_health_now(t.collector_health, t.status_counters,
                                    global_max(t.collector_health, "collect_time"))


def os_resource_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host-resource card per target."""
    t = _t(spark, data_dir)
    return health.os_resource_now(t.host_samples, t.collector_health, t.status_counters,
                                  global_max(t.host_samples, "collect_time"))


def slow_sql_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target: can slow statements be collected, and how many in the last hour."""
    t = _t(spark, data_dir)
    return health.slow_sql_status(ingest.target_capability(t.setting_snapshots), ingest.slow_log_events(t.slow_log),
                                  t.status_counters, global_max(t.slow_log, "start_time"))


def summary_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """One headline row per target over ten current-state views."""
    t = _t(spark, data_dir)
    # Several views ask when a server last reported: the answer is a small table of its own.
    beats = _settled(newest_per_key(t.status_counters, name="collect_time"), "newest-status")
    as_of = global_max(t.collector_health, "collect_time")
    active = now.active_session_now(ingest.active_session(t.session_snapshots), beats)
    plist = now.processlist_now(ingest.processlist(t.session_snapshots), beats, as_of)
    risk_views = {
        "WORKLOAD": now.workload_now(t.status_counters),
        "SESSION": active.select("target_id", "risk_level").unionByName(plist.select("target_id", "risk_level")),
        "TRX": now.innodb_trx_now(ingest.innodb_trx(t.session_snapshots), beats),
        "LOCK": now.lock_tree_now(ingest.lock_wait(t.lock_waits), beats),
        "BUFPOOL": now.buffer_pool_now(ingest.buffer_pool(t.buffer_pools)),
        "TBLLOCK": now.table_lock_now(ingest.table_lock(t.object_wait_stats)),
        "SQL": now.top_sql_ranked(ingest.digest_rows(t.digest_stats)),
        "INDEX": now.index_io_now(ingest.index_io(t.object_wait_stats)),
        "FILEIO": now.file_io_now(ingest.file_io(t.file_io)),
    }
    return health.summary_kpi(beats, risk_views, health.module_health_now(t.collector_health, beats, as_of),
                              ingest.target_capability(t.setting_snapshots))


def _settled(rows: DataFrame, name: str) -> DataFrame:
    """Write a small result that several views share, and read it back."""
    path = fresh_output_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


# ---- export and streams --------------------------------------------------------

def copy_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session snapshots written as tab-separated bulk-load text; returns the written lines."""
    out = fresh_output_dir(spark, "copy-text")
    write_copy_text(_t(spark, data_dir).session_snapshots, out)
    return spark.read.text(out).withColumnRenamed("value", "line")


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_output_dir(spark, name)
    return f"{base}/sink", f"{base}/checkpoint"


def stream_status_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving status lists landed as global-status rows, each key once; drained result."""
    sink, ckpt = _stream_dirs(spark, "stream-status")
    stream.status_ingest(spark, stream.stream_table(spark, data_dir, "status_counters"), sink, ckpt).awaitTermination()
    return stream.drop_partition_column(stream.landed_rows(spark, sink)).select(*_GLOBAL_STATUS_COLUMNS)


def stream_slow_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving slow-log re-reads loaded once per entry; drained result."""
    sink, ckpt = _stream_dirs(spark, "stream-slow-log")
    stream.slow_log_dedup(spark, stream.stream_table(spark, data_dir, "slow_log"), sink, ckpt).awaitTermination()
    return stream.drop_partition_column(stream.landed_rows(spark, sink)).select(*_SLOW_LOG_COLUMNS)


def stream_sql_text_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving statement-text batches upserted into the text dimension; drained result."""
    sink, ckpt = _stream_dirs(spark, "stream-sql-text")
    stream.sql_text_upsert(spark, stream.stream_table(spark, data_dir, "digest_texts"), sink, ckpt).awaitTermination()
    return stream.sql_text_result(spark, sink)


def stream_digest_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-digest counter deltas maintained as snapshots arrive; drained result."""
    sink, ckpt = _stream_dirs(spark, "stream-digest-delta")
    stream.digest_delta(spark, stream.stream_table(spark, data_dir, "digest_stats"), sink, ckpt).awaitTermination()
    return stream.digest_delta_result(spark, sink)


def stream_workload_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed per-minute workload rates emitted once each; drained result."""
    sink, ckpt = _stream_dirs(spark, "stream-workload")
    stream.workload_minute(spark, stream.stream_table(spark, data_dir, "status_counters"), sink, ckpt).awaitTermination()
    return stream.workload_minute_result(spark, sink)


def stream_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert episodes per server, kept up as status snapshots arrive; drained result."""
    sink, ckpt = _stream_dirs(spark, "stream-alerts")
    stream.alert_episodes(spark, stream.stream_table(spark, data_dir, "status_counters"), sink, ckpt).awaitTermination()
    return stream.alert_episodes_result(spark, sink)


_GLOBAL_STATUS_COLUMNS = ["target_id", "collect_time", "variable_name", "variable_value", "variable_value_num",
                          "is_numeric_yn", "variable_category"]
_SLOW_LOG_COLUMNS = ["target_id", "start_time", "sql_hash", "user_host", "query_time_ms", "lock_time_ms",
                     "rows_sent", "rows_examined", "db_name", "sql_text", "collect_time"]


# ---- reports ----------------------------------------------------------------

def digest_latency_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements that got slower in the last hour than in the day before."""
    return reports.digest_latency_regression(_t(spark, data_dir).digest_history)


def fleet_setting_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Servers whose setting differs from most of the fleet."""
    return reports.fleet_setting_outliers(_t(spark, data_dir).setting_snapshots)


def capacity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days until connections and buffer-pool pages run out."""
    return reports.capacity_forecast(_t(spark, data_dir).instance_history)


def lock_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables by the lock waiting they cost."""
    return reports.lock_hotspots(_t(spark, data_dir).lock_waits)


def lock_chain_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone who waits for each root blocker."""
    return reports.lock_chain_depth(_t(spark, data_dir).lock_waits)


def unused_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexes that are written but never read."""
    return reports.unused_indexes(_t(spark, data_dir).object_wait_stats)


def slow_statement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slow statements by total time, literals masked."""
    return reports.slow_statement_report(_t(spark, data_dir).slow_log)


def workload_redo_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workload and redo counters of every status snapshot."""
    return reports.workload_redo_history(_t(spark, data_dir).status_counters)


def workload_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells of hours with far more or far fewer queries than usual."""
    return incidents.workload_incidents(_t(spark, data_dir).instance_history)


def transaction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction that the session snapshots showed, and whom it blocked."""
    t = _t(spark, data_dir)
    return incidents.transaction_profile(t.session_snapshots, t.lock_waits)


def availability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server and day: downtime, restarts and availability."""
    return reports.availability_report(_t(spark, data_dir).instance_history)


def client_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which accounts and client machines load each server."""
    return reports.client_load_report(_t(spark, data_dir).session_snapshots)


def setting_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the same statements got slower or faster after each setting change."""
    t = _t(spark, data_dir)
    return reports.setting_change_impact(trends.variable_drift(ingest.variable_snapshot(t.setting_snapshots)), t.digest_history)


def status_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status history thinned to minutes, in a table partitioned by day."""
    rows, path = reports.status_minute_rollup(_t(spark, data_dir).status_counters), fresh_output_dir(spark, "status-minutes")
    replace_days(rows, path, "minute")
    return read_partitioned(spark, path, rows.schema)


# ---- Oracle servers ------------------------------------------------------------

def oracle_stat_pivots(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row of system, OS, redo and workload statistics per snapshot."""
    return oracle_history.stat_pivots(_t(spark, data_dir).oracle_system_stats)


def oracle_redo_switch_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds between redo log switches, from the redo that was written."""
    return oracle_history.redo_switches(_t(spark, data_dir).oracle_system_stats)


def oracle_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour by hour, the time on the CPU and in every class of waiting."""
    return oracle_history.time_profile(_t(spark, data_dir).oracle_system_stats)


def oracle_plan_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements that run with a slower plan than one they had."""
    return oracle_history.plan_regressions(_t(spark, data_dir).oracle_sql)


# Every public function of this module is a job.
__all__ = sorted(name for name, obj in list(globals().items())
                 if inspect.isfunction(obj) and obj.__module__ == __name__ and not name.startswith("_"))
