"""Current-state views: the newest snapshot (or newest interval) per target.

Each view is a DataFrame function over landed rows.  Per-target anchors are
small aggregates joined back by broadcast; interval views pair snapshots
with ``counter_deltas`` inside a short anchored lookback.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbpulse.functions.columns import (
    COUNTER,
    DEC,
    data_age_seconds,
    numeric_or_null,
    ratio,
    risk_ladder,
    risk_reason,
    round_dec,
    yn,
)
from dbpulse.operators.counters import counter_deltas
from dbpulse.operators.pivot import pivot_max
from dbpulse.operators.ranking import rank_by, top_n
from dbpulse.operators.snapshots import anchored_lookback, latest_fresh_snapshot, latest_snapshot

# Status variables used by the workload views (output column -> variable name).
WORKLOAD_COUNTERS = {
    "QUERIES": "Queries", "QUESTIONS": "Questions", "COM_COMMIT": "Com_commit", "COM_ROLLBACK": "Com_rollback",
    "COM_SELECT": "Com_select", "COM_INSERT": "Com_insert", "COM_UPDATE": "Com_update",
    "COM_DELETE": "Com_delete", "SLOW_QUERIES": "Slow_queries", "BYTES_SENT": "Bytes_sent",
    "CREATED_TMP_DISK_TABLES": "Created_tmp_disk_tables", "CREATED_TMP_TABLES": "Created_tmp_tables",
    "INNODB_BUFFER_POOL_READS": "Innodb_buffer_pool_reads",
    "INNODB_BUFFER_POOL_READ_REQUESTS": "Innodb_buffer_pool_read_requests",
}
WORKLOAD_GAUGES = {
    "THREADS_RUNNING": "Threads_running", "THREADS_CONNECTED": "Threads_connected",
    "INNODB_ROW_LOCK_CURRENT_WAITS": "Innodb_row_lock_current_waits",
}


def status_snapshots(global_status: DataFrame) -> DataFrame:
    """Typed global-status rows pivoted to one row per (target, snapshot)."""
    mapping = {**WORKLOAD_COUNTERS, **WORKLOAD_GAUGES}
    return pivot_max(global_status, ["target_id", "collect_time"], "variable_name", "variable_value_num", mapping)


def status_window(status_counters: DataFrame, lookback_sec: float | None, with_anchor: bool = True) -> DataFrame:
    """Workload snapshots of raw status lists, pivoted, within a per-target lookback.

    Same rows as pivoting the typed global-status table, but the lookback
    filter runs on the raw rows before the pivot's shuffle (the per-target
    anchor is a small aggregate joined by broadcast), and the pivot's ``max``
    absorbs repeated copies of a snapshot, so no separate de-duplication
    shuffle is needed.  Keeps the target's newest snapshot time as
    ``__newest`` when ``with_anchor``.
    """
    from dbpulse.plans.ingest import status_category

    rows = status_counters.where(status_category("variable_name").isNotNull())
    keys = ["target_id", "collect_time"]
    if lookback_sec is not None:
        rows = anchored_lookback(rows, lookback_sec, anchor_col="__newest")
        keys.append("__newest")
    typed = rows.select(*keys, "variable_name", numeric_or_null("variable_value", DEC).alias("variable_value_num"))
    mapping = {**WORKLOAD_COUNTERS, **WORKLOAD_GAUGES}
    # The anchor rides along as a grouping key, so no second join is needed.
    snaps = pivot_max(typed, keys, "variable_name", "variable_value_num", mapping)
    if lookback_sec is None and with_anchor:
        snaps = snaps.join(snaps.groupBy("target_id").agg(F.max("collect_time").alias("__newest")), ["target_id"])
    return snaps if with_anchor else snaps.drop("__newest") if "__newest" in snaps.columns else snaps


def _d(name: str):
    return F.col("d_" + name)


def workload_now(status_counters: DataFrame) -> DataFrame:
    """Latest per-second workload rates per target with risk level and reasons.

    The newest snapshot has a previous one exactly when the 15 s window holds
    two snapshots, so the kept row is the delta row at the target's newest time.
    """
    snaps = status_window(status_counters, 15)
    # A 15 s window holds a handful of snapshots per target: one plain lag suffices.
    deltas = counter_deltas(snaps, ["target_id"], "collect_time", list(WORKLOAD_COUNTERS), split_by_day=False)
    newest = deltas.where(F.col("collect_time") == F.col("__newest"))
    el = F.col("elapsed_sec")

    def rate(num):
        return round_dec(ratio(num, el), 2)

    tmp_pct = F.lit(100.0) * ratio(_d("CREATED_TMP_DISK_TABLES"), _d("CREATED_TMP_TABLES"))
    hit_pct = F.lit(100.0) * (F.lit(1.0) - ratio(_d("INNODB_BUFFER_POOL_READS"),
                                                 _d("INNODB_BUFFER_POOL_READ_REQUESTS")))
    running = F.col("THREADS_RUNNING")
    waits = F.col("INNODB_ROW_LOCK_CURRENT_WAITS")
    level = risk_ladder([
        ((running >= 50) | (waits >= 10), "CRITICAL"),
        ((running >= 30) | (hit_pct < 95) | (tmp_pct >= 50), "WARNING"),
    ])
    reason = risk_reason([
        (running >= 30, "THREADS_RUNNING_HIGH"), (waits >= 1, "ROW_LOCK_WAITS"),
        (hit_pct < 95, "BUFFER_HIT_LOW"), (tmp_pct >= 50, "DISK_TMP_HIGH"),
    ])
    return newest.select(
        "target_id", "collect_time", "prev_collect_time", round_dec(el, 3).alias("elapsed_sec"),
        rate(_d("QUERIES")).alias("qps"), rate(_d("QUESTIONS")).alias("questions_per_sec"),
        rate(_d("COM_COMMIT") + _d("COM_ROLLBACK")).alias("tps"), rate(_d("COM_SELECT")).alias("select_per_sec"),
        rate(_d("COM_INSERT") + _d("COM_UPDATE") + _d("COM_DELETE")).alias("dml_per_sec"),
        rate(_d("SLOW_QUERIES")).alias("slow_queries_per_sec"), rate(_d("BYTES_SENT")).alias("bytes_sent_per_sec"),
        round_dec(tmp_pct, 2).alias("tmp_disk_table_pct"), round_dec(hit_pct, 2).alias("buffer_hit_pct"),
        running.cast(DEC).alias("threads_running"), waits.cast(DEC).alias("row_lock_current_waits"),
        level.alias("risk_level"), reason.alias("risk_reason"))


def active_session_now(active_sessions: DataFrame, status_counters: DataFrame) -> DataFrame:
    """Sessions of each target's newest active-session snapshot with flags and risk."""
    rows = latest_fresh_snapshot(active_sessions, status_counters, 8)
    t = F.col("time_sec")
    lock = F.col("wait_class") == F.lit("LOCK")
    level = risk_ladder([
        (lock & (t >= 60), "CRITICAL"), (t >= 300, "CRITICAL"), (lock, "WARNING"), (t >= 60, "WARNING"),
        (F.col("rows_examined") >= 1_000_000, "WARNING"),
    ])
    reason = risk_reason([(t >= 300, "LONG_RUNNING_5MIN"), (lock, "LOCK_WAIT"),
                          (F.col("rows_examined") >= 1_000_000, "ROWS_EXAMINED_1M")])
    return rows.select(
        "target_id", "collect_time", "processlist_id", "thread_id", "user_name", "command", "wait_class",
        "time_sec", "rows_examined", "digest", yn(t >= 300).alias("is_long_running_yn"),
        yn(lock).alias("is_lock_wait_yn"), level.alias("risk_level"), reason.alias("risk_reason"))


def processlist_now(processlist: DataFrame, status_counters: DataFrame, as_of: Column) -> DataFrame:
    """Connections of each target's newest processlist snapshot with a lock heuristic."""
    rows = latest_fresh_snapshot(processlist, status_counters, 8).withColumn("as_of", as_of)
    t = F.col("time_sec")
    lock = F.coalesce(F.lower(F.col("proc_state")).contains("lock"), F.lit(False))
    level = risk_ladder([
        (t >= 300, "CRITICAL"), (lock & (t >= 60), "CRITICAL"), (t >= 60, "WARNING"), (lock, "WARNING"),
        (F.col("examined_rows") >= 1_000_000, "WARNING"),
    ])
    reason = risk_reason([(t >= 300, "LONG_RUNNING_5MIN"), (lock, "LOCK_WAIT_HEURISTIC"),
                          (F.col("examined_rows") >= 1_000_000, "ROWS_EXAMINED_1M")])
    return rows.select(
        "target_id", "collect_time", "id", "user_name", "command", "proc_state", "time_sec",
        yn(t >= 300).alias("is_long_running_yn"), yn(lock).alias("is_lock_wait_yn"),
        level.alias("risk_level"), reason.alias("risk_reason"),
        data_age_seconds("collect_time", "as_of").alias("data_age_sec"))


def _newest_interval(rows: DataFrame, entity: list[str], counters: list[str], lookback_sec: float,
                     max_gap_sec: float, copies: bool = False) -> DataFrame:
    """Deltas of the target's newest snapshot against each entity's previous row.

    ``copies`` says that rows may be stored twice: they are dropped within the lookback only.

    The lookback is minutes long, so each (target, entity) partition holds a
    few rows and a plain ``lag`` needs no day split.
    """
    window = anchored_lookback(rows, lookback_sec, anchor_col="__newest")
    window = window.dropDuplicates(["target_id", *entity, "collect_time"]) if copies else window
    deltas = counter_deltas(window, ["target_id", *entity], "collect_time", counters, split_by_day=False)
    return deltas.where((F.col("collect_time") == F.col("__newest"))
                        & (F.col("elapsed_sec") <= F.lit(float(max_gap_sec)))).drop("__newest")


def top_sql_ranked(digests: DataFrame) -> DataFrame:
    """Statement digests of the newest interval, ranked by elapsed time, with risk (no text)."""
    counters = ["count_star_cum", "sum_timer_wait_ps_cum", "sum_lock_time_ps_cum", "sum_rows_examined_cum",
                "sum_rows_sent_cum", "sum_no_index_used_cum"]
    d = _newest_interval(digests, ["schema_name", "digest"], counters, 180, 120, copies=True)
    d = d.where(F.col("d_count_star_cum") > 0)
    cnt, timer = F.col("d_count_star_cum"), F.col("d_sum_timer_wait_ps_cum")
    avg_ms = ratio(timer, cnt) / F.lit(1e9)
    avg_exam = ratio("d_sum_rows_examined_cum", cnt)
    per_sent = ratio("d_sum_rows_examined_cum", "d_sum_rows_sent_cum")
    level = risk_ladder([
        ((avg_ms >= 1000) | (avg_exam >= 1e7), "CRITICAL"),
        ((avg_ms >= 100) | (F.col("d_sum_no_index_used_cum") > 0) | (per_sent >= 1000) | (avg_exam >= 1e6),
         "WARNING"),
    ])
    ranked = rank_by(d, ["target_id"], [timer.desc(), F.col("schema_name"), F.col("digest")], "rank_elapsed")
    out = ranked.select(
        "target_id", "schema_name", "digest", "collect_time", "rank_elapsed",
        cnt.cast(COUNTER).alias("delta_count"), round_dec(timer / F.lit(1e9), 2).alias("elapsed_ms_total"),
        round_dec(avg_ms, 3).alias("avg_elapsed_ms"),
        round_dec(F.col("d_sum_lock_time_ps_cum") / F.lit(1e9), 3).alias("lock_ms_total"),
        round_dec(avg_exam, 0).alias("avg_rows_examined"), round_dec(per_sent, 1).alias("rows_examined_per_sent"),
        level.alias("risk_level"))
    return out


def top_sql_now(digests: DataFrame, digest_texts: DataFrame) -> DataFrame:
    """Statement digests ranked by elapsed time between the two newest snapshots, with their text.

    The text dimension is built only for the ranked statements.
    """
    from dbpulse.plans.dimension import sql_text_dimension

    ranked = top_sql_ranked(digests)
    text = sql_text_dimension(digest_texts, keys=ranked).select(
        "target_id", "schema_name", "digest", "digest_text", "sql_type")
    return ranked.join(text, ["target_id", "schema_name", "digest"], "left")


def innodb_trx_now(trx: DataFrame, status_counters: DataFrame) -> DataFrame:
    """Open transactions of each target's newest transaction snapshot with risk."""
    rows = latest_fresh_snapshot(trx, status_counters, 8)
    age = F.col("trx_age_sec")
    wait = F.col("trx_wait_sec")
    lw = F.col("trx_state") == F.lit("LOCK WAIT")
    locked = F.coalesce(F.col("trx_rows_locked"), F.lit(0))
    modified = F.coalesce(F.col("trx_rows_modified"), F.lit(0))
    idle = (F.col("command") == F.lit("Sleep")) & (age >= 60)
    trx_type = risk_ladder([(lw, "LOCK_WAIT"), (age >= 1800, "LONG_TRX"), (locked >= 10000, "HEAVY_LOCK"),
                            (modified >= 10000, "HEAVY_MODIFY")])
    level = risk_ladder([(lw & (wait >= 60), "CRITICAL"), (age >= 1800, "CRITICAL"), (lw, "WARNING"),
                         (age >= 300, "WARNING"), ((locked >= 10000) | (modified >= 10000), "WARNING")])
    reason = risk_reason([(lw, "LOCK_WAIT"), (age >= 300, "LONG_TRX_5MIN"), (locked >= 10000, "ROWS_LOCKED_HIGH"),
                          (modified >= 10000, "ROWS_MODIFIED_HIGH"), (idle, "IDLE_IN_TRX")])
    return rows.select(
        "target_id", "collect_time", "trx_id", "trx_state", "trx_age_sec", "trx_wait_sec", "command",
        trx_type.alias("trx_type"), yn(idle).alias("idle_in_trx_yn"), level.alias("risk_level"),
        reason.alias("risk_reason"))


def lock_tree_now(lock_edges: DataFrame, status_counters: DataFrame) -> DataFrame:
    """Blocker-to-waiter edges of the newest lock snapshot, root blockers and kill candidates."""
    rows = latest_fresh_snapshot(lock_edges, status_counters, 8)
    waiting = (rows.select("target_id", "collect_time", F.col("waiting_trx_id").alias("blocking_trx_id"))
               .distinct().withColumn("__blocker_waits", F.lit(True)))
    flagged = rows.join(waiting, ["target_id", "collect_time", "blocking_trx_id"], "left")
    root = F.col("__blocker_waits").isNull()
    w = F.col("wait_sec")
    kill = (F.col("blocking_thread_id").isNotNull() & (w >= 60)
            & (F.coalesce(F.col("blocking_user"), F.lit("")) != F.lit("system user")) & root)
    return flagged.select(
        "target_id", "collect_time", "waiting_trx_id", "blocking_trx_id", "wait_sec", "blocking_thread_id",
        "blocking_user", yn(root).alias("root_blocker_yn"), yn(kill).alias("kill_candidate_yn"),
        risk_ladder([(w >= 300, "CRITICAL"), (w >= 60, "WARNING")]).alias("risk_level"),
        risk_reason([(w >= 60, "WAIT_60SEC_OVER"), (w >= 300, "WAIT_300SEC_OVER")]).alias("risk_reason"))


def buffer_pool_now(pools: DataFrame) -> DataFrame:
    """Per pool of the newest buffer-pool snapshot: free, data, dirty, hit percentages."""
    rows = latest_snapshot(pools)
    free = F.lit(100.0) * ratio("free_buffers", "pool_size_pages")
    data = F.lit(100.0) * ratio("database_pages", "pool_size_pages")
    dirty = F.lit(100.0) * ratio("modified_database_pages", "database_pages")
    hit = F.col("hit_rate_per_1000").cast("double") / F.lit(10.0)
    pending = F.coalesce(F.col("pending_reads"), F.lit(0)) + F.coalesce(F.col("pending_flush_list"), F.lit(0))
    level = risk_ladder([(hit < 90, "CRITICAL"), (free < 1, "CRITICAL"), (hit < 95, "WARNING"),
                         (dirty >= 75, "WARNING"), (pending >= 100, "WARNING")])
    reason = risk_reason([(hit < 95, "BUFFER_HIT_LOW"), (free < 1, "FREE_BUFFERS_LOW"),
                          (dirty >= 75, "DIRTY_PAGES_HIGH"), (pending >= 100, "IO_PENDING_HIGH")])
    return rows.select(
        "target_id", "collect_time", "pool_id", round_dec(free, 2).alias("free_pct"),
        round_dec(data, 2).alias("data_pct"), round_dec(dirty, 2).alias("dirty_pct"),
        round_dec(hit, 2).alias("hit_pct"), level.alias("risk_level"), reason.alias("risk_reason"))


def index_io_now(index_rows: DataFrame) -> DataFrame:
    """Index I/O between the two newest snapshots: usage class, ranks, risk."""
    counters = ["count_star_cum", "count_read_cum", "count_write_cum", "sum_timer_wait_ps_cum"]
    d = _newest_interval(index_rows, ["object_schema", "table_name", "index_name"], counters, 180, 120)
    d = d.where(F.col("d_count_star_cum") > 0)
    cnt, rd, wr = F.col("d_count_star_cum"), F.col("d_count_read_cum"), F.col("d_count_write_cum")
    no_idx = F.col("index_name").isNull()
    avg = ratio("d_sum_timer_wait_ps_cum", cnt) / F.lit(1e9)
    read_rate = ratio(rd, "elapsed_sec")
    usage = (F.when(no_idx & (rd > 0), F.lit("NO_INDEX_READ"))
             .when(no_idx & (wr > 0), F.lit("INSERT_OR_WRITE_PATH"))
             .when(no_idx, F.lit("NO_INDEX"))
             .when(rd == 0, F.lit("WRITE_ONLY_INDEX"))
             .when(wr == 0, F.lit("READ_ONLY"))
             .when(rd >= F.lit(5) * wr, F.lit("READ_HEAVY"))
             .when(wr >= F.lit(5) * rd, F.lit("WRITE_HEAVY"))
             .otherwise(F.lit("MIXED")))
    level = risk_ladder([((no_idx & (read_rate >= 100)) | (avg >= 10), "CRITICAL"),
                         ((no_idx & (rd > 0)) | (avg >= 1), "WARNING")])
    order = [F.col("object_schema"), F.col("table_name"), F.col("index_name").asc_nulls_last()]
    ranked = rank_by(d, ["target_id"], [cnt.desc(), *order], "rank_io")
    ranked = rank_by(ranked, ["target_id", "object_schema", "table_name"], [cnt.desc(), *order], "rank_table_io")
    return ranked.select(
        "target_id", "object_schema", "table_name", "index_name", "collect_time",
        cnt.cast(COUNTER).alias("delta_count"), round_dec(avg, 3).alias("avg_wait_ms"),
        usage.alias("usage_class"), "rank_io", "rank_table_io", level.alias("risk_level"))


def table_lock_now(lock_rows: DataFrame) -> DataFrame:
    """Table lock waits between the two newest snapshots, ranked by wait time."""
    counters = ["count_star_cum", "sum_timer_wait_ps_cum"]
    d = _newest_interval(lock_rows, ["object_schema", "table_name"], counters, 180, 120)
    d = d.where(F.col("d_count_star_cum") > 0)
    cnt, wait = F.col("d_count_star_cum"), F.col("d_sum_timer_wait_ps_cum")
    rate = ratio(cnt, "elapsed_sec")
    avg = ratio(wait, cnt) / F.lit(1e9)
    level = risk_ladder([(avg >= 100, "CRITICAL"), (rate >= 100, "WARNING"), (avg >= 10, "WARNING")])
    reason = risk_reason([(avg >= 10, "LOCK_WAIT_LATENCY_HIGH"), (rate >= 100, "LOCK_CONTENTION_HIGH")])
    ranked = rank_by(d, ["target_id"], [wait.desc(), F.col("object_schema"), F.col("table_name")], "rank_lock")
    return ranked.select(
        "target_id", "object_schema", "table_name", "collect_time", cnt.cast(COUNTER).alias("delta_count"),
        round_dec(rate, 2).alias("lock_wait_per_sec"), round_dec(avg, 3).alias("avg_lock_wait_ms"),
        "rank_lock", level.alias("risk_level"), reason.alias("risk_reason"))


def file_io_now(file_rows: DataFrame) -> DataFrame:
    """Per file instrument: IOPS, throughput and latencies with fsync-aware risk."""
    counters = ["count_read_cum", "count_write_cum", "count_misc_cum", "sum_bytes_read_cum", "sum_bytes_write_cum",
                "sum_timer_read_ps_cum", "sum_timer_write_ps_cum", "sum_timer_misc_ps_cum"]
    d = _newest_interval(file_rows, ["event_name"], counters, 180, 120)
    rd, wr, misc = F.col("d_count_read_cum"), F.col("d_count_write_cum"), F.col("d_count_misc_cum")
    d = d.where(rd + wr + misc > 0)
    el = F.col("elapsed_sec")
    avg_r = ratio("d_sum_timer_read_ps_cum", rd) / F.lit(1e9)
    avg_w = ratio("d_sum_timer_write_ps_cum", wr) / F.lit(1e9)
    avg_m = ratio("d_sum_timer_misc_ps_cum", misc) / F.lit(1e9)
    logs = F.col("file_category").isin("LOG", "BINLOG", "RELAYLOG")
    level = risk_ladder([((avg_r >= 20) | (avg_w >= 20), "CRITICAL"), (logs & (avg_m >= 20), "CRITICAL"),
                         ((avg_r >= 5) | (avg_w >= 5), "WARNING"), (logs & (avg_m >= 5), "WARNING")])
    return d.select(
        "target_id", "event_name", "file_category", "collect_time", round_dec(ratio(rd + wr, el), 1).alias("iops"),
        round_dec(ratio(F.col("d_sum_bytes_read_cum") / F.lit(1048576.0), el), 3).alias("read_mb_per_sec"),
        round_dec(ratio(F.col("d_sum_bytes_write_cum") / F.lit(1048576.0), el), 3).alias("write_mb_per_sec"),
        round_dec(avg_r, 3).alias("avg_read_ms"), round_dec(avg_w, 3).alias("avg_write_ms"),
        round_dec(avg_m, 3).alias("avg_misc_ms"), level.alias("risk_level"))


def instance_now(instance_rows: DataFrame, as_of: Column) -> DataFrame:
    """Newest instance card per target with connection-usage status and data age."""
    rows = latest_snapshot(instance_rows).withColumn("as_of", as_of)
    pct = F.col("connection_usage_pct")
    status = F.when(pct >= 90, F.lit("crit")).when(pct >= 75, F.lit("warn")).otherwise(F.lit("ok"))
    return rows.select(
        "target_id", "collect_time", "host_name", "version", "max_connections", "threads_connected",
        "connection_usage_pct", "uptime_days", status.alias("connection_status"),
        data_age_seconds("collect_time", "as_of").alias("data_age_sec"))


# Server settings shown on the settings card.
KEY_SETTINGS = [
    "version", "max_connections", "innodb_buffer_pool_size", "innodb_log_file_size",
    "innodb_flush_log_at_trx_commit", "sync_binlog", "innodb_flush_method", "innodb_io_capacity",
    "innodb_read_io_threads", "innodb_write_io_threads", "max_allowed_packet", "wait_timeout",
    "interactive_timeout", "table_open_cache", "thread_cache_size", "tmp_table_size", "max_heap_table_size",
    "slow_query_log", "long_query_time", "performance_schema",
]


def variable_now(variables: DataFrame, as_of: Column) -> DataFrame:
    """Key server settings from each target's newest settings snapshot, with data age."""
    rows = latest_snapshot(variables).where(F.lower(F.col("variable_name")).isin(KEY_SETTINGS))
    return rows.withColumn("as_of", as_of).select(
        "target_id", "variable_name", "variable_value", "is_numeric_yn",
        data_age_seconds("collect_time", "as_of").alias("data_age_sec"))


def slow_sql_now(slow_events: DataFrame, as_of: Column, limit: int = 100) -> DataFrame:
    """The newest ``limit`` slow statements per target started in the last hour."""
    recent = (slow_events.withColumn("as_of", as_of)
              .where(F.col("start_time") >= F.col("as_of") - F.make_dt_interval(mins=F.lit(60))))
    kept = top_n(recent, ["target_id"], [F.col("start_time").desc(), F.col("sql_hash")], limit, "__rank")
    qt = F.col("query_time_ms")
    return kept.select(
        "target_id", "start_time", "sql_hash", "user_host", "db_name", "query_time_ms", "rows_examined",
        F.substring("sql_text", 1, 500).alias("sql_text_display"),
        F.char_length("sql_text").cast("bigint").alias("sql_text_len"),
        F.when(qt >= 10000, F.lit("crit")).when(qt >= 3000, F.lit("warn")).otherwise(F.lit("ok"))
        .alias("query_time_status"),
        F.when(F.col("rows_examined") >= 1_000_000, F.lit("warn")).otherwise(F.lit("ok"))
        .alias("rows_examined_status"))


# Engine metric subsystems shown on the engine card, and their category.
ENGINE_METRIC_CATEGORIES = {
    "buffer": "BUFFER", "lock": "LOCK", "transaction": "TRX", "purge": "PURGE", "file_system": "FILE_IO",
    "os": "FILE_IO", "index": "INDEX", "log": "LOG",
}


def innodb_metrics_now(metrics: DataFrame, as_of: Column) -> DataFrame:
    """Newest engine metric rows per target, ordered by category and name.

    ``metrics``: (target_id, collect_time, metric_name, subsystem, metric_count,
    count_reset, metric_type).  Only the listed subsystems are kept; the
    category comes from the subsystem; counters are flagged.
    """
    sub = F.lower(F.col("subsystem"))
    rows = latest_snapshot(metrics.where(sub.isin(list(ENGINE_METRIC_CATEGORIES))))
    category = None
    for name, cat in ENGINE_METRIC_CATEGORIES.items():
        category = F.when(sub == name, F.lit(cat)) if category is None else category.when(sub == name, F.lit(cat))
    out = rows.withColumn("as_of", as_of).select(
        "target_id", "collect_time", "metric_name", "subsystem", category.alias("metric_category"), "metric_count",
        "count_reset", "metric_type",
        yn(F.lower(F.col("metric_type")).isin("counter", "status_counter")).alias("is_counter_yn"),
        data_age_seconds("collect_time", "as_of").alias("data_age_sec"))
    return out.orderBy("target_id", "metric_category", "metric_name")
