"""Ingest transforms: raw collected rows -> typed metric tables.

Each function maps raw frames to the landed table's columns.  They are
narrow (row-wise) transforms plus, where the source can deliver a snapshot
twice, a key de-duplication; their keys start with (target_id, collect_time)
so a fleet's snapshots are processed in parallel.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbpulse.functions.columns import (
    COUNTER,
    DEC,
    classify_prefix,
    is_numeric_text,
    numeric_or_null,
    round_dec,
    sha256_text,
    trim_blank,
    whole_seconds_between,
    yn,
)
from dbpulse.operators.asof import asof_fill

# Global status variables kept by the metric table, by category (names are
# compared case-insensitively).
STATUS_CATEGORIES = {
    "CONNECTION": ["Connections", "Aborted_connects", "Aborted_clients", "Max_used_connections",
                   "Threads_connected", "Threads_running", "Threads_cached", "Threads_created"],
    "SQL": ["Questions", "Queries", "Slow_queries", "Com_select", "Com_insert", "Com_update",
            "Com_delete", "Com_commit", "Com_rollback"],
    "NETWORK": ["Bytes_received", "Bytes_sent"],
    "TABLE_CACHE": ["Open_tables", "Opened_tables"],
    "TEMP": ["Created_tmp_tables", "Created_tmp_disk_tables", "Created_tmp_files"],
    "HANDLER": ["Handler_read_key", "Handler_read_rnd_next", "Handler_write", "Handler_update",
                "Handler_delete"],
    "INNODB_BUFFER": ["Innodb_buffer_pool_read_requests", "Innodb_buffer_pool_reads",
                      "Innodb_buffer_pool_write_requests", "Innodb_buffer_pool_pages_total",
                      "Innodb_buffer_pool_pages_data", "Innodb_buffer_pool_pages_dirty",
                      "Innodb_buffer_pool_pages_free"],
    "INNODB_IO": ["Innodb_data_read", "Innodb_data_written", "Innodb_data_fsyncs",
                  "Innodb_os_log_written", "Innodb_log_waits"],
    "INNODB_ROW": ["Innodb_rows_read", "Innodb_rows_inserted", "Innodb_rows_updated",
                   "Innodb_rows_deleted", "Innodb_row_lock_waits", "Innodb_row_lock_time",
                   "Innodb_row_lock_current_waits"],
}

# Wait-event instrument prefixes and their wait class (first match wins).
WAIT_CLASS_PREFIXES = [
    ("wait/io/file/", "IO_FILE"),
    ("wait/io/table/", "IO_TABLE"),
    ("wait/io/", "IO"),
    ("wait/lock/", "LOCK"),
    ("wait/synch/mutex/", "MUTEX"),
    ("wait/synch/rwlock/", "RWLOCK"),
    ("wait/synch/cond/", "COND"),
    ("wait/synch/", "SYNCH"),
]

# File I/O instrument prefixes and their file category (first match wins).
FILE_CATEGORY_PREFIXES = [
    ("wait/io/file/innodb/innodb_data_file", "DATA"),
    ("wait/io/file/innodb/innodb_log_file", "LOG"),
    ("wait/io/file/innodb/innodb_temp", "TEMP"),
    ("wait/io/file/sql/binlog", "BINLOG"),
    ("wait/io/file/sql/relaylog", "RELAYLOG"),
]

# Schemas of the server itself, excluded from object statistics.
SYSTEM_SCHEMAS = ["mysql", "performance_schema", "information_schema", "sys"]

# Statement kinds recognised from the leading keyword of a statement text.
SQL_TYPES = ["SELECT", "INSERT", "UPDATE", "DELETE", "CALL", "REPLACE"]


def snapshot_keys(df: DataFrame) -> list[str]:
    """What names a snapshot, with the day column where a table is partitioned by it, so that views can prune days."""
    return ["target_id", "collect_time", *(["collect_date"] if "collect_date" in df.columns else [])]


def status_category(name_col) -> F.Column:
    """Category of a whitelisted status variable, NULL for any other name."""
    name = F.upper(F.col(name_col) if isinstance(name_col, str) else name_col)
    expr = None
    for cat, names in STATUS_CATEGORIES.items():
        cond = name.isin([n.upper() for n in names])
        expr = F.when(cond, F.lit(cat)) if expr is None else expr.when(cond, F.lit(cat))
    return expr


def global_status(status_counters: DataFrame, arrange: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Typed global-status rows: whitelist, numeric parse, category.

    ``arrange`` is applied to the listed rows before columns are derived, so
    that grouping them for their files moves nothing that can be computed later.
    """
    # Rows equal in (target, time, name) are copies, so a whole-row distinct is
    # the key de-duplication (a hash aggregate with map-side combining).
    listed = [name.upper() for names in STATUS_CATEGORIES.values() for name in names]
    src = (status_counters.select(*snapshot_keys(status_counters), "variable_name", "variable_value")
           .where(F.upper("variable_name").isin(listed))
           .distinct())
    src = arrange(src) if arrange else src
    return src.select(
        *snapshot_keys(src), "variable_name", "variable_value",
        numeric_or_null("variable_value", DEC).alias("variable_value_num"),
        yn(is_numeric_text("variable_value")).alias("is_numeric_yn"),
        status_category("variable_name").alias("variable_category"))


def _is_on(col) -> F.Column:
    return F.upper(col).isin("ON", "1")


def instance_status(status_counters: DataFrame, setting_snapshots: DataFrame) -> DataFrame:
    """One wide instance card per status snapshot, with the settings in force."""
    ints = {
        "uptime_sec": ("Uptime", "bigint"), "threads_connected": ("Threads_connected", "bigint"),
        "threads_running": ("Threads_running", "bigint"),
        "max_used_connections": ("Max_used_connections", "bigint"),
        "connections_cum": ("Connections", COUNTER), "questions_cum": ("Questions", COUNTER),
        "queries_cum": ("Queries", COUNTER), "slow_queries_cum": ("Slow_queries", COUNTER),
        "bytes_sent_cum": ("Bytes_sent", COUNTER),
    }
    name = F.upper(F.col("variable_name"))
    value = F.col("variable_value")
    is_int = F.coalesce(value.rlike(r"^-?[0-9]+$"), F.lit(False))
    aggs = [F.max(F.when(name == F.lit(src.upper()), F.when(is_int, value.try_cast(t)))).alias(out)
            for out, (src, t) in ints.items()]
    snaps = status_counters.groupBy("target_id", "collect_time").agg(*aggs)

    settings = setting_snapshots.where(F.col("scope") == "variable")
    sname = F.lower(F.col("name"))
    sval = F.col("value")
    wanted = {
        "host_name": ("hostname", sval),
        "version": ("version", sval),
        "max_connections": ("max_connections", sval),
        "read_only": ("read_only", F.coalesce(sval, F.lit(""))),
        "performance_schema": ("performance_schema", F.coalesce(sval, F.lit(""))),
    }
    values = {out: (sname == F.lit(n), v) for out, (n, v) in wanted.items()}
    filled = asof_fill(snaps, settings.where(sname.isin([n for n, _ in wanted.values()])),
                       ["target_id"], "collect_time", "collect_time", values)
    mc = F.col("max_connections").try_cast("bigint")
    flag = lambda c: F.when(F.col(c).isNull(), F.lit(None).cast("string")).otherwise(yn(_is_on(F.col(c))))
    out = filled.select(
        "target_id", "collect_time", "host_name", "version",
        flag("read_only").alias("read_only_yn"), flag("performance_schema").alias("performance_schema_yn"),
        mc.alias("max_connections"), "uptime_sec",
        round_dec(F.col("uptime_sec") / F.lit(86400.0), 2).alias("uptime_days"),
        "threads_connected", "threads_running", "max_used_connections",
        round_dec(F.lit(100.0) * F.col("threads_connected") / F.nullif(mc, F.lit(0)), 2)
        .alias("connection_usage_pct"),
        round_dec(F.lit(100.0) * F.col("max_used_connections") / F.nullif(mc, F.lit(0)), 2)
        .alias("max_used_conn_pct"),
        "connections_cum", "questions_cum", "queries_cum", "slow_queries_cum", "bytes_sent_cum")
    return out


def wait_class(col) -> F.Column:
    """Wait class of a wait-event instrument name; NULL for no wait or 'idle'."""
    ev = F.col(col) if isinstance(col, str) else col
    cls = classify_prefix(ev, WAIT_CLASS_PREFIXES, "OTHER")
    return F.when(ev.isNull() | (F.lower(ev) == F.lit("idle")), F.lit(None).cast("string")).otherwise(cls)


def active_session(session_snapshots: DataFrame) -> DataFrame:
    """Sessions that wait or are not sleeping, with wait class and statement hash."""
    waiting = F.col("wait_event").isNotNull() & (F.col("wait_event") != F.lit("idle"))
    keep = (F.col("command") != F.lit("Sleep")) | waiting
    return session_snapshots.where(F.coalesce(keep, F.lit(False))).select(
        *snapshot_keys(session_snapshots), "thread_id", "processlist_id", "user_name", "host", "db_name",
        "command", "wait_event", wait_class("wait_event").alias("wait_class"), "proc_state", "time_sec",
        "digest", F.col("sql_text").alias("sql_text_sample"), sha256_text("sql_text").alias("sql_text_hash"),
        "lock_time_ms", "rows_examined", "rows_sent")


def processlist(session_snapshots: DataFrame) -> DataFrame:
    """Non-sleeping connections per snapshot with a hash of the statement text."""
    return session_snapshots.where(F.col("command") != F.lit("Sleep")).select(
        *snapshot_keys(session_snapshots), F.col("processlist_id").alias("id"), "user_name", "host", "db_name",
        "command", "time_sec", "time_ms", "proc_state", F.col("sql_text").alias("info"),
        sha256_text("sql_text").alias("info_hash"), F.col("rows_examined").alias("examined_rows"))


DIGEST_COUNTERS = ["count_star_cum", "sum_timer_wait_ps_cum", "max_timer_wait_ps", "sum_lock_time_ps_cum",
                   "sum_rows_examined_cum", "sum_rows_sent_cum", "sum_rows_affected_cum",
                   "sum_created_tmp_disk_tables_cum", "sum_no_index_used_cum", "sum_errors_cum"]


def default_schema(col) -> F.Column:
    """'(global)' for a NULL or empty schema name."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull() | (c == F.lit("")), F.lit("(global)")).otherwise(c)


def digest_rows(digest_stats: DataFrame) -> DataFrame:
    """Cumulative digest counters with a default schema label, without empty digests; copies stay."""
    src = digest_stats.where(F.col("digest").isNotNull() & (F.col("count_star_cum") > 0))
    return src.select(
        *snapshot_keys(src), default_schema("schema_name").alias("schema_name"), "digest",
        *[F.col(c).cast(COUNTER).alias(c) for c in DIGEST_COUNTERS], "first_seen", "last_seen")


def sql_digest(digest_stats: DataFrame, arrange: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Cumulative digest counters per snapshot, default schema label, no empty digests; ``arrange`` is applied to them last."""
    rows = digest_rows(digest_stats).dropDuplicates(["target_id", "collect_time", "schema_name", "digest"])
    return arrange(rows) if arrange else rows


def innodb_trx(session_snapshots: DataFrame) -> DataFrame:
    """Open transactions per snapshot with age, lock-wait time and statement."""
    src = session_snapshots.where(F.col("trx_id").isNotNull() & (F.col("trx_id") != 0))
    return src.select(
        *snapshot_keys(src), "trx_id", "trx_state", "trx_started",
        whole_seconds_between("collect_time", "trx_started").alias("trx_age_sec"),
        "trx_wait_started", whole_seconds_between("collect_time", "trx_wait_started").alias("trx_wait_sec"),
        F.col("processlist_id").alias("trx_mysql_thread_id"), "trx_rows_locked", "trx_rows_modified",
        "trx_isolation_level", "user_name", "host", "db_name", "command",
        F.col("time_sec").alias("process_time_sec"), F.col("sql_text").alias("sql_text_sample"),
        sha256_text("sql_text").alias("sql_text_hash"))


def lock_wait(lock_waits: DataFrame) -> DataFrame:
    """Lock-wait edges per snapshot with an edge key hash and statement hashes."""
    key = F.concat_ws("|", F.col("waiting_trx_id").cast("string"), F.col("blocking_trx_id").cast("string"),
                      F.col("requested_lock_id").cast("string"), F.col("blocking_lock_id").cast("string"))
    return lock_waits.select(
        *snapshot_keys(lock_waits), F.sha2(key, 256).alias("wait_key_hash"), "waiting_trx_id",
        "blocking_trx_id", "wait_started", whole_seconds_between("collect_time", "wait_started").alias("wait_sec"),
        "waiting_thread_id", "waiting_user", sha256_text("waiting_sql").alias("waiting_sql_hash"),
        F.col("waiting_sql").alias("waiting_sql_sample"), "blocking_thread_id", "blocking_user",
        sha256_text("blocking_sql").alias("blocking_sql_hash"), F.col("blocking_sql").alias("blocking_sql_sample"),
        "lock_object", F.concat_ws("/", "lock_type", "lock_mode").alias("lock_type_summary"))


def _app_objects(object_wait_stats: DataFrame, source: str) -> DataFrame:
    return object_wait_stats.where(
        (F.col("source") == F.lit(source)) & (F.col("count_star_cum") > 0)
        & ~F.lower(F.col("object_schema")).isin(SYSTEM_SCHEMAS))


def index_io(object_wait_stats: DataFrame) -> DataFrame:
    """Per-index I/O wait counters of application schemas."""
    cols = ["count_star_cum", "sum_timer_wait_ps_cum", "count_read_cum", "sum_timer_read_ps_cum",
            "count_write_cum", "sum_timer_write_ps_cum", "count_fetch_cum", "count_insert_cum",
            "count_update_cum", "count_delete_cum"]
    return _app_objects(object_wait_stats, "index_io").select(
        *snapshot_keys(object_wait_stats), "object_schema", "table_name", "index_name",
        *[F.col(c).cast(COUNTER).alias(c) for c in cols])


def table_lock(object_wait_stats: DataFrame) -> DataFrame:
    """Per-table lock wait counters of application schemas."""
    cols = ["count_star_cum", "sum_timer_wait_ps_cum", "count_read_cum", "sum_timer_read_ps_cum",
            "count_write_cum", "sum_timer_write_ps_cum"]
    return _app_objects(object_wait_stats, "table_lock").select(
        *snapshot_keys(object_wait_stats), "object_schema", "table_name",
        *[F.col(c).cast(COUNTER).alias(c) for c in cols])


def file_category(col) -> F.Column:
    """File category of a file I/O instrument name."""
    ev = F.lower(F.col(col) if isinstance(col, str) else col)
    by_prefix = classify_prefix(ev, FILE_CATEGORY_PREFIXES, None, case_insensitive=False)
    temp = ev.contains("temp") | ev.contains("tmp")
    return F.coalesce(by_prefix, F.when(temp, F.lit("TEMP")).otherwise(F.lit("OTHER")))


def file_io(file_io_raw: DataFrame) -> DataFrame:
    """File I/O counters per instrument with a file category."""
    cols = ["count_star_cum", "count_read_cum", "sum_timer_read_ps_cum", "sum_bytes_read_cum",
            "count_write_cum", "sum_timer_write_ps_cum", "sum_bytes_write_cum", "count_misc_cum",
            "sum_timer_misc_ps_cum", "sum_timer_wait_ps_cum"]
    src = file_io_raw.where(F.lower(F.col("event_name")).startswith("wait/io/file/")
                            & (F.col("count_star_cum") > 0))
    return src.select(*snapshot_keys(src), "event_name", file_category("event_name").alias("file_category"),
                      *[F.col(c).cast(COUNTER).alias(c) for c in cols])


BUFFER_POOL_COLUMNS = ["target_id", "collect_time", "pool_id", "pool_size_pages", "free_buffers", "database_pages",
                       "old_database_pages", "modified_database_pages", "pending_reads", "pending_flush_lru",
                       "pending_flush_list", "number_pages_read_cum", "number_pages_created_cum",
                       "number_pages_written_cum", "number_pages_get_cum", "hit_rate_per_1000",
                       "pages_made_young_cum", "pages_not_made_young_cum"]


def buffer_pool(buffer_pools: DataFrame) -> DataFrame:
    """Buffer-pool instance statistics under the metric table's names and types."""
    return buffer_pools.select(*snapshot_keys(buffer_pools), *[
        F.round(F.col(c).cast("double"), 6).cast(DEC).alias(c) if c == "hit_rate_per_1000" else F.col(c)
        for c in BUFFER_POOL_COLUMNS[2:]])


def variable_snapshot(setting_snapshots: DataFrame) -> DataFrame:
    """Hourly server settings with a numeric flag per value."""
    return setting_snapshots.where(F.col("scope") == F.lit("variable")).select(
        *snapshot_keys(setting_snapshots), F.col("name").alias("variable_name"), F.col("value").alias("variable_value"),
        yn(is_numeric_text("value")).alias("is_numeric_yn"))


CONSUMER_FLAGS = {
    "ps_statements_digest_yn": "statements_digest",
    "ps_statements_current_yn": "events_statements_current",
    "ps_waits_yn": "events_waits_current",
    "ps_io_yn": "events_stages_current",
}


def target_capability(setting_snapshots: DataFrame) -> DataFrame:
    """Per settings snapshot: instrumentation consumers, collection mode, slow-log setup."""
    name = F.lower(F.col("name"))
    value = F.col("value")
    is_var = F.col("scope") == F.lit("variable")
    is_cons = F.col("scope") == F.lit("consumer")

    def var(n):
        return F.max(F.when(is_var & (name == F.lit(n)), F.struct(value.alias("v"))))

    aggs = [var("performance_schema").alias("__ps"), var("slow_query_log").alias("__sl"),
            var("log_output").alias("__lo"), var("long_query_time").alias("__lq"), var("version").alias("__ver")]
    for out, consumer in CONSUMER_FLAGS.items():
        aggs.append(F.max(F.when(is_cons & (name == F.lit(consumer)) & (F.upper(value) == "YES"),
                                 F.lit(1))).alias(out))
    snaps = setting_snapshots.groupBy("target_id", "collect_time").agg(*aggs)
    ps = yn(_is_on(F.col("__ps.v")))
    flags = {out: yn(F.col(out) == 1) for out in CONSUMER_FLAGS}
    out = snaps.select(
        "target_id", "collect_time", ps.alias("performance_schema_yn"),
        *[flags[o].alias(o) for o in CONSUMER_FLAGS],
        yn(_is_on(F.col("__ps.v")) & (F.col("ps_statements_digest_yn") == 1)
           & (F.col("ps_statements_current_yn") == 1)).alias("digest_capable_yn"),
        F.when(_is_on(F.col("__ps.v")), F.lit("ENHANCED")).otherwise(F.lit("BASIC")).alias("collection_mode"),
        yn(_is_on(F.col("__sl.v"))).alias("slow_log_enabled_yn"),
        F.col("__lo.v").alias("slow_log_output"),
        yn(F.upper(F.col("__lo.v")).contains("TABLE")).alias("slow_log_table_yn"),
        numeric_or_null(F.col("__lq.v"), DEC).alias("slow_log_query_time"),
        F.col("__ver.v").alias("server_version"))
    return out


def slow_log_entries(slow_log: DataFrame) -> DataFrame:
    """Slow-log rows shaped for the event table (before de-duplication)."""
    return slow_log.select(
        "target_id", "start_time", sha256_text("sql_text").alias("sql_hash"),
        trim_blank("user_host").alias("user_host"),
        round_dec(F.col("query_time") * F.lit(1000.0), 3).alias("query_time_ms"),
        round_dec(F.col("lock_time") * F.lit(1000.0), 3).alias("lock_time_ms"),
        "rows_sent", "rows_examined", trim_blank("db_name").alias("db_name"),
        trim_blank("sql_text").alias("sql_text"), "collect_time")


def slow_log_events(slow_log: DataFrame) -> DataFrame:
    """One row per (target_id, start_time, sql_hash), from the earliest batch holding it.

    Equal to inserting the re-read batches one after another with
    insert-if-absent, computed in one set-based pass.
    """
    from dbpulse.operators.upsert import pick_per_key

    entries = slow_log_entries(slow_log)
    return pick_per_key(entries, ["target_id", "start_time", "sql_hash"], "collect_time", newest=False).select(
        *entries.columns)


def sql_text_rows(digest_texts: DataFrame) -> DataFrame:
    """Digest-text batch rows shaped for the text dimension (hash before trimming)."""
    src = digest_texts.where(F.col("digest").isNotNull())
    text = trim_blank("digest_text")
    upper = F.upper(text)
    sql_type = None
    for kw in SQL_TYPES:
        cond = upper.startswith(kw)
        sql_type = F.when(cond, F.lit(kw)) if sql_type is None else sql_type.when(cond, F.lit(kw))
    sql_type = sql_type.otherwise(F.lit("ETC"))
    return src.select(
        "target_id", trim_blank(default_schema("schema_name")).alias("schema_name"),
        trim_blank("digest").alias("digest"), text.alias("digest_text"),
        sha256_text("digest_text").alias("digest_text_hash"), sql_type.alias("sql_type"),
        "first_seen", "last_seen", "collect_time")
