"""Oracle-source dataset transforms over landed dynamic-view snapshots.

Inputs carry ``target_id`` and ``collect_time`` on every row; every join,
pivot and ranking is keyed by (target_id, collect_time) first, so all
snapshots of a fleet are processed in one set-based pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbpulse.functions.columns import ratio, round_dec
from dbpulse.operators.ranking import multi_metric_top_n

SNAP = ["target_id", "collect_time"]

# Lock mode codes and their names.
LOCK_MODE_NAMES = {0: "None", 1: "Null", 2: "Row-S", 3: "Row-X", 4: "Share", 5: "S/Row-X", 6: "Exclusive"}

# Segment statistics pivoted per segment (output column -> statistic name).
SEGMENT_STATISTICS = {
    "physical_reads_cum": "physical reads",
    "logical_reads_cum": "logical reads",
    "physical_writes_cum": "physical writes",
    "phys_read_req_cum": "physical read requests",
    "phys_write_req_cum": "physical write requests",
    "row_lock_waits_cum": "row lock waits",
    "buffer_busy_waits_cum": "buffer busy waits",
    "itl_waits_cum": "ITL waits",
}
# The four measures a segment must rank among the top N by (any of them).
SEGMENT_RANK_MEASURES = ["physical_reads_cum", "logical_reads_cum", "row_lock_waits_cum", "buffer_busy_waits_cum"]


def lock_mode_name(code: Column) -> Column:
    """Name of a lock mode code; unknown codes keep their number as text."""
    expr = None
    for value, name in LOCK_MODE_NAMES.items():
        expr = F.when(code == value, F.lit(name)) if expr is None else expr.when(code == value, F.lit(name))
    return expr.otherwise(code.cast("string"))


def active_sessions(sessions: DataFrame, session_io: DataFrame, processes: DataFrame, transactions: DataFrame,
                    monitor_sid: DataFrame, monitor_user: str) -> DataFrame:
    """Active user sessions with I/O, process and transaction details; the monitor's own session excluded.

    ``monitor_sid`` holds (target_id, collect_time, agent_sid): the session the
    collector itself used for that snapshot.
    """
    io = session_io.select(*SNAP, "sid", *[F.col(c).alias("io_" + c) for c in
                                           ["physical_reads", "block_gets", "consistent_gets", "block_changes"]])
    proc = processes.select(*SNAP, F.col("addr").alias("paddr"), F.col("spid").alias("os_pid"), "pga_used_mem",
                            "pga_alloc_mem")
    trx = transactions.select(*SNAP, F.col("addr").alias("taddr"), F.col("start_time").alias("tx_start_time"),
                              "used_ublk", "used_urec")
    joined = (sessions.join(io, SNAP + ["sid"], "left").join(proc, SNAP + ["paddr"], "left")
              .join(trx, SNAP + ["taddr"], "left").join(monitor_sid, SNAP, "left"))
    keep = ((F.col("status") == "ACTIVE") & (F.col("type") == "USER")
            & (F.col("agent_sid").isNull() | (F.col("sid") != F.col("agent_sid")))
            & (F.coalesce(F.col("username"), F.lit("")) != F.lit(monitor_user)))
    nvl = lambda c: F.coalesce(F.col(c), F.lit(0))
    return joined.where(keep).select(
        *SNAP, "con_id", "sid", F.col("serial").alias("serial_no"), "username", "status", "state", "wait_class",
        "event", F.when(F.col("state") == "WAITING", F.round(F.col("wait_time_micro") / 1000, 0))
        .otherwise(F.lit(0)).cast("bigint").alias("wait_time_ms"),
        "sql_id", "last_call_et", F.col("blocking_session").alias("blocking_sid"),
        F.col("final_blocking_session").alias("final_blocking_sid"),
        nvl("io_physical_reads").alias("phys_reads"), nvl("io_block_gets").alias("block_gets"),
        nvl("io_consistent_gets").alias("consistent_gets"),
        (nvl("io_block_gets") + nvl("io_consistent_gets")).alias("logical_reads"),
        nvl("io_block_changes").alias("block_changes"), "os_pid", "pga_used_mem", "pga_alloc_mem", "tx_start_time",
        nvl("used_ublk").alias("used_ublk"), nvl("used_urec").alias("used_urec"))


def lock_session_pairs(sessions: DataFrame, locks: DataFrame) -> DataFrame:
    """Waiting session, holding session, the requested lock and the mode the holder has.

    Waiter -> holder is the waiter's blocking session (a waiter with several has
    a row for each, in ``sessions`` and here) in the same snapshot and
    container; the requested lock is the waiter's TM/TX lock with a request,
    the held lock the holder's lock on the same resource with a mode.
    """
    w = sessions.where(F.col("blocking_session").isNotNull() & (F.col("type") == "USER")).alias("w")
    h = sessions.dropDuplicates([*SNAP, "con_id", "sid"]).alias("h")
    wl = locks.where((F.col("request") > 0) & F.col("type").isin("TM", "TX")).alias("wl")
    hl = locks.where(F.col("lmode") > 0).alias("hl")
    on_snap = lambda a, b: (F.col(f"{a}.target_id") == F.col(f"{b}.target_id")) & (
        F.col(f"{a}.collect_time") == F.col(f"{b}.collect_time"))
    joined = (w.join(h, on_snap("w", "h") & (F.col("h.sid") == F.col("w.blocking_session"))
                     & (F.col("h.con_id") == F.col("w.con_id")), "left")
              .join(wl, on_snap("w", "wl") & (F.col("wl.sid") == F.col("w.sid")), "left")
              .join(hl, on_snap("w", "hl") & (F.col("hl.sid") == F.col("h.sid")) & (F.col("hl.type") == F.col("wl.type"))
                    & (F.col("hl.id1") == F.col("wl.id1")) & (F.col("hl.id2") == F.col("wl.id2")), "left"))
    return joined.select(
        F.col("w.target_id").alias("target_id"), F.col("w.collect_time").alias("collect_time"),
        F.col("w.con_id").alias("con_id"), F.col("w.sid").alias("waiter_sid"),
        F.col("w.serial").alias("waiter_serial_no"), F.col("w.username").alias("waiter_username"),
        F.col("w.sql_id").alias("waiter_sql_id"), F.col("w.event").alias("waiter_event"),
        F.col("w.seconds_in_wait").alias("waiter_seconds_in_wait"), F.col("h.sid").alias("holder_sid"),
        F.col("h.serial").alias("holder_serial_no"), F.col("h.username").alias("holder_username"),
        F.col("h.status").alias("holder_status"), F.col("h.sql_id").alias("holder_sql_id"),
        F.col("w.final_blocking_session").alias("final_blocking_sid"), F.col("wl.type").alias("lock_type"),
        F.when(F.col("hl.lmode").isNotNull(), lock_mode_name(F.col("hl.lmode"))).alias("lock_mode"))


def segment_topn(segment_stats: DataFrame, n: int = 100) -> DataFrame:
    """Per snapshot, segments in the top ``n`` by any of four cumulative measures.

    ``segment_stats`` is tall: one row per (segment, statistic_name, value).
    The pivot is one conditional aggregation; the four rankings share one
    partitioning by snapshot.
    """
    seg = SNAP + ["con_id", "owner", "object_name", "subobject_name", "tablespace_name", "object_type"]
    src = (segment_stats.where(F.col("statistic_name").isin(list(SEGMENT_STATISTICS.values())))
           .withColumn("subobject_name", F.coalesce("subobject_name", F.lit(" ")))
           .withColumn("tablespace_name", F.coalesce("tablespace_name", F.lit(" ")))
           .withColumn("object_type", F.coalesce("object_type", F.lit(" "))))
    aggs = [F.max(F.when(F.col("statistic_name") == F.lit(name), F.col("value")).otherwise(F.lit(0))).alias(out)
            for out, name in SEGMENT_STATISTICS.items()]
    wide = src.groupBy(*seg).agg(*aggs)
    ties = [F.col("owner"), F.col("object_name"), F.col("subobject_name")]
    metrics = {f"rank_{m.replace('_cum', '')}": [F.col(m).desc(), *ties] for m in SEGMENT_RANK_MEASURES}
    return multi_metric_top_n(wide, SNAP, metrics, n)


def _pivot(tall: DataFrame, names: dict[str, str]) -> DataFrame:
    aggs = [F.max(F.when(F.col("stat_name") == F.lit(src), F.col("value"))).alias(out) for out, src in names.items()]
    return tall.where(F.col("stat_name").isin(list(names.values()))).groupBy(*SNAP).agg(*aggs)


def os_cpu_stats(os_stats: DataFrame) -> DataFrame:
    """Cumulative OS CPU times per snapshot, with the derived total time."""
    wide = _pivot(os_stats, {"busy": "BUSY_TIME", "idle": "IDLE_TIME", "user": "USER_TIME", "sys": "SYS_TIME",
                             "nice": "NICE_TIME", "iowait": "IOWAIT_TIME", "cpus": "NUM_CPUS"})
    z = lambda c: F.coalesce(F.col(c), F.lit(0))
    return wide.select(*SNAP, z("busy").alias("busy_time_cum"), z("idle").alias("idle_time_cum"),
                       z("user").alias("user_time_cum"), z("sys").alias("sys_time_cum"),
                       z("nice").alias("nice_time_cum"), z("iowait").alias("iowait_time_cum"),
                       (z("busy") + z("idle")).alias("total_time_cum"),
                       F.coalesce(F.col("cpus"), F.lit(1)).alias("cpu_count"))


def os_memory_stats(os_stats: DataFrame) -> DataFrame:
    """Memory and swap per snapshot: usage ratios and a swap alert level."""
    wide = _pivot(os_stats, {"phys": "PHYSICAL_MEMORY_BYTES", "free": "FREE_MEMORY_BYTES",
                             "inactive": "INACTIVE_MEMORY_BYTES", "avail": "AVAILABLE_MEMORY_BYTES",
                             "swap_total": "SWAP_TOTAL_BYTES", "swap_free": "SWAP_FREE_BYTES"})
    real_free = F.coalesce(F.col("avail"), F.col("free") + F.coalesce(F.col("inactive"), F.lit(0)))
    used = F.col("phys") - real_free
    swap_total = F.col("swap_total")
    swap_used = swap_total - F.coalesce(F.col("swap_free"), F.lit(0))
    swap_ratio = ratio(swap_used, swap_total)
    alert = (F.when(F.coalesce(swap_total, F.lit(0)) == 0, F.lit("NORMAL"))
             .when(swap_ratio >= 0.30, F.lit("CRITICAL")).when(swap_ratio >= 0.10, F.lit("WARNING"))
             .otherwise(F.lit("NORMAL")))
    return wide.select(
        *SNAP, F.col("phys").alias("physical_memory_bytes"), real_free.alias("free_memory_bytes"),
        used.alias("used_memory_bytes"), round_dec(F.col("phys") / F.lit(1073741824.0), 1).alias("physical_memory_gb"),
        round_dec(real_free / F.lit(1073741824.0), 1).alias("free_memory_gb"),
        round_dec(F.lit(100.0) * ratio(used, "phys"), 2).alias("memory_usage_pct"),
        swap_total.alias("swap_total_bytes"), F.col("swap_free").alias("swap_free_bytes"),
        F.when(swap_total.isNotNull(), swap_used).alias("swap_used_bytes"),
        F.when(F.coalesce(swap_total, F.lit(0)) != 0, round_dec(F.lit(100.0) * swap_ratio, 2)).alias("swap_usage_pct"),
        alert.alias("swap_alert_level"),
        F.when(swap_total.isNull(), F.lit("N")).otherwise(F.lit("Y")).alias("swap_data_available"))


# Error codes (zero-padded to five digits) that make an alert-log message critical or a warning.
ALERT_CRITICAL_CODES = ["00600", "07445", "04031", "04030", "00447", "00704", "00313", "00312", "01157", "01110",
                        "01092", "03113", "03135"]
ALERT_WARNING_CODES = ["01555", "01652", "01653", "01654", "00020", "00018", "00060", "02049", "00239"]


def alert_log_rows(messages: DataFrame) -> DataFrame:
    """Alert-log messages worth keeping, with error code, severity and a hashed key.

    ``messages``: (target_id, con_id, originating_timestamp, message_text,
    message_type, message_level, module_id).
    """
    text = F.col("message_text")
    keep = text.like("%ORA-%") | F.col("message_level").isin(1, 2)
    code_text = F.regexp_extract(text, r"ORA-([0-9]+)", 1)
    code = F.when(code_text != "", F.lpad(code_text, 5, "0"))
    level = (F.when(code.isin(ALERT_CRITICAL_CODES), F.lit("CRITICAL"))
             .when(code.isin(ALERT_WARNING_CODES), F.lit("WARNING"))
             .when(F.col("message_level") == 1, F.lit("CRITICAL"))
             .when(F.col("message_level") == 2, F.lit("WARNING")).otherwise(F.lit("INFO")))
    con = F.coalesce(F.col("con_id"), F.lit(0))
    key = F.concat_ws("|", con.cast("string"), F.date_format("originating_timestamp", "yyyyMMddHHmmssSSS"), text)
    return messages.where(keep).select(
        "target_id", con.alias("con_id"), "originating_timestamp", "message_text",
        F.when(code_text != "", code_text.cast("bigint")).alias("ora_error_code"), level.alias("alert_level"),
        "message_type", "message_level", "module_id", F.upper(F.sha1(key)).alias("message_hash"))


def alert_log_ingest(messages: DataFrame, period_sec: int = 60, window_sec: int = 120) -> DataFrame:
    """The alert-log table after runs every ``period_sec`` that each read the last ``window_sec``.

    The first run whose window holds a message is the run at the next period
    boundary at or after it; since the window is at least the period, every
    message is read, and insert-if-absent keeps that first copy.  Computed
    set-based: one row per (target, container, time, hash) with its load time.
    """
    if window_sec < period_sec:
        raise ValueError("the read window must cover the run period")
    from dbpulse.operators.upsert import pick_per_key

    rows = alert_log_rows(messages)
    epoch = F.unix_micros("originating_timestamp")
    step = F.lit(period_sec * 1_000_000)
    first_run = F.timestamp_micros(((epoch + step - F.lit(1)) / step).cast("bigint") * step)
    loaded = rows.withColumn("loaded_at", first_run)
    keys = ["target_id", "con_id", "originating_timestamp", "message_hash"]
    return pick_per_key(loaded, keys, "loaded_at", newest=False).select(*loaded.columns)


def undo_intervals(transactions: DataFrame, interval_min: int = 10) -> DataFrame:
    """Undo-usage intervals from transaction snapshots.

    ``transactions``: (target_id, collect_time, trx_id, used_ublk, query_sec).
    Per ``interval_min`` interval: undo blocks (sum over transactions of their
    largest use), transaction count, longest query and highest concurrency.
    """
    step = interval_min * 60
    begin = F.timestamp_seconds((F.unix_seconds("collect_time") / step).cast("bigint") * step)
    rows = transactions.withColumn("begin_time", begin)
    per_trx = rows.groupBy("target_id", "begin_time", "trx_id").agg(F.max("used_ublk").alias("ublk"),
                                                                    F.max("query_sec").alias("qsec"))
    per_snap = rows.groupBy("target_id", "begin_time", "collect_time").agg(
        F.count_distinct("trx_id").alias("concurrency"))
    a = per_trx.groupBy("target_id", "begin_time").agg(
        F.sum("ublk").alias("undoblks"), F.count(F.lit(1)).alias("txncount"), F.max("qsec").alias("maxquerylen"))
    b = per_snap.groupBy("target_id", "begin_time").agg(F.max("concurrency").alias("maxconcurrency"),
                                                         F.max("collect_time").alias("last_seen"))
    out = a.join(b, ["target_id", "begin_time"], "inner")
    return out.withColumn("end_time", F.col("begin_time") + F.make_dt_interval(mins=F.lit(interval_min)))


def undo_interval_upsert(table: DataFrame, intervals: DataFrame, as_of: Column, keep_hours: int = 24) -> DataFrame:
    """Upsert the last ``keep_hours`` of intervals; the still-open interval is refreshed on each run."""
    from dbpulse.operators.upsert import upsert_update

    recent = intervals.where(F.col("begin_time") >= as_of - F.make_dt_interval(hours=F.lit(keep_hours)))
    return upsert_update(table, recent.select(*table.columns), ["target_id", "begin_time"], "last_seen")


def redo_switch_intervals(switches: DataFrame, log_files: DataFrame) -> DataFrame:
    """Seconds between consecutive redo log switches per thread, with the log configuration summary.

    ``switches``: (target_id, thread, sequence, first_time);
    ``log_files``: (target_id, group_no, member, bytes).  The result is keyed by (target, thread, sequence),
    so re-reading a switch upserts the same row.
    """
    thread = ["target_id", "thread", "sequence"]
    dedup = switches.groupBy(*thread).agg(F.min("first_time").alias("first_time"))
    # The switch before has the number before: a join on it needs no server's history in one task.
    before = dedup.select("target_id", "thread", (F.col("sequence") + 1).alias("sequence"), F.col("first_time").alias("prev_time"))
    paired = dedup.join(before, thread, "left").withColumn(
        "interval_sec", (F.unix_micros("first_time") - F.unix_micros("prev_time")) / F.lit(1_000_000.0))
    config = log_files.groupBy("target_id").agg(
        F.count_distinct("group_no").alias("log_groups"), F.count(F.lit(1)).alias("log_members"),
        F.min("bytes").alias("min_log_bytes"), F.max("bytes").alias("max_log_bytes"))
    return paired.join(config, ["target_id"], "left").select(
        "target_id", "thread", "sequence", "first_time", "prev_time", round_dec("interval_sec", 3).alias("interval_sec"),
        "log_groups", "log_members", "min_log_bytes", "max_log_bytes")


# Parsing schemas of the database itself and of the monitor; their statements are not collected.
SYSTEM_SCHEMAS = ["SYS", "SYSTEM", "DBPULSE", "DBSNMP"]


def active_sql_texts(sql_stats: DataFrame) -> DataFrame:
    """Statement texts of the dimension: executed, with a plan, non-system, newest copy per statement.

    ``sql_stats``: (target_id, con_id, sql_id, child_number, plan_hash_value,
    executions, elapsed_time, parsing_schema_name, module, sql_text,
    last_active_time).  Runs every minute read statements active in the last
    30 minutes and upsert them; every statement is read by some run and the
    latest run wins, so the final dimension keeps each statement's newest row.
    """
    from dbpulse.operators.upsert import pick_per_key

    keep = (F.col("sql_id").isNotNull() & (F.col("plan_hash_value") > 0) & (F.col("executions") > 0)
            & (F.col("elapsed_time") > 0) & ~F.upper(F.col("parsing_schema_name")).isin(SYSTEM_SCHEMAS))
    rows = sql_stats.where(keep)
    return pick_per_key(rows, ["target_id", "con_id", "sql_id", "child_number"], "last_active_time",
                        newest=True).select(*rows.columns)


def bind_captures(binds: DataFrame, sql_stats: DataFrame) -> DataFrame:
    """Captured bind values of non-system statements, each capture inserted once.

    ``binds``: (target_id, con_id, sql_id, child_number, bind_name, position,
    datatype_string, value_string, last_captured).  A capture is kept when its
    value is set and a statement of a non-system schema exists for it
    (semi join); the key (target, container, statement, child, position,
    capture time) makes re-reads insert nothing.
    """
    from dbpulse.operators.upsert import pick_per_key

    keys = ["target_id", "con_id", "sql_id", "child_number"]
    user_sql = (sql_stats.where(~F.upper(F.col("parsing_schema_name")).isin(SYSTEM_SCHEMAS)).select(*keys)
                .distinct())
    kept = binds.where(F.col("value_string").isNotNull()).join(user_sql, keys, "left_semi")
    return pick_per_key(kept, keys + ["position", "last_captured"], "bind_name", newest=False).select(*binds.columns)


def plan_key_set(sql_stats: DataFrame, active: DataFrame, top_elapsed: int = 20, top_gets: int = 10,
                 recent_min: int = 5) -> DataFrame:
    """Statements whose plans are kept, per statistics snapshot.

    The union of the top ``top_elapsed`` by elapsed time, the top ``top_gets``
    by buffer gets, the statements running in active user sessions and all that
    were active in the last ``recent_min`` minutes, all of non-system schemas.  ``sql_stats``: (target_id, collect_time, con_id,
    sql_id, child_number, plan_hash_value, elapsed_time, buffer_gets,
    executions, parsing_schema_name, last_active_time); ``active``:
    (target_id, collect_time, con_id, sql_id, child_number).
    """
    from dbpulse.operators.ranking import top_n

    user = sql_stats.where(~F.upper(F.col("parsing_schema_name")).isin(SYSTEM_SCHEMAS))
    ran = user.where((F.col("elapsed_time") > 0) & (F.col("executions") > 0))
    keys = [*SNAP, "con_id", "sql_id", "plan_hash_value"]
    by_elapsed = top_n(ran, SNAP, [F.col("elapsed_time").desc(), F.col("sql_id")], top_elapsed).select(*keys)
    by_gets = top_n(ran, SNAP, [F.col("buffer_gets").desc(), F.col("sql_id")], top_gets).select(*keys)
    fresh = user.where((F.col("plan_hash_value") > 0) & (
        F.col("last_active_time") >= F.col("collect_time") - F.make_dt_interval(mins=F.lit(recent_min))))
    by_recent = fresh.select(*keys)
    running = (active.join(user.where(F.col("plan_hash_value") > 0), [*SNAP, "con_id", "sql_id", "child_number"],
                           "inner").select(*keys))
    return by_elapsed.unionByName(by_gets).unionByName(running).unionByName(by_recent).distinct()


def plan_upsert(plan_lines: DataFrame, key_set: DataFrame) -> DataFrame:
    """Plan lines of the key-set statements, upserted: the newest copy of each line is kept.

    ``plan_lines``: (target_id, collect_time, con_id, sql_id, child_number,
    plan_hash_value, id, ...).  Statements are matched on (target, container,
    statement, plan) against every snapshot's key set.
    """
    from dbpulse.operators.upsert import pick_per_key

    keys = ["target_id", "con_id", "sql_id", "plan_hash_value"]
    wanted = key_set.select(*keys).distinct()
    chosen = plan_lines.join(wanted, keys, "left_semi")
    return pick_per_key(chosen, keys + ["child_number", "id"], "collect_time", newest=True).select(*plan_lines.columns)


# Recovery-area file types reported in their own columns; any other type goes to the OTHER bucket.
RECOVERY_FILE_TYPES = ["ARCHIVED LOG", "BACKUP PIECE", "FLASHBACK LOG", "IMAGE COPY", "CONTROL FILE", "REDO LOG",
                       "FOREIGN ARCHIVED LOG"]


def recovery_area_usage(dest: DataFrame, usage: DataFrame) -> DataFrame:
    """Recovery-area usage per snapshot: limit and use, plus used/reclaimable/file count per file type.

    ``dest``: (target_id, collect_time, space_limit_bytes, space_used_bytes,
    space_reclaimable_bytes, number_of_files); ``usage``: (target_id,
    collect_time, file_type, percent_space_used, percent_space_reclaimable,
    number_of_files).  Types outside the known list are summed into other_*.
    """
    ft = F.upper(F.col("file_type"))
    aggs = []
    for name in RECOVERY_FILE_TYPES:
        col = name.lower().replace(" ", "_")
        hit = ft == F.lit(name)
        aggs += [F.max(F.when(hit, F.col("percent_space_used"))).alias(f"{col}_used_pct"),
                 F.max(F.when(hit, F.col("percent_space_reclaimable"))).alias(f"{col}_reclaimable_pct"),
                 F.max(F.when(hit, F.col("number_of_files"))).alias(f"{col}_file_count")]
    other = ~ft.isin(RECOVERY_FILE_TYPES)
    aggs += [F.sum(F.when(other, F.col("percent_space_used")).otherwise(F.lit(0))).alias("other_used_pct"),
             F.sum(F.when(other, F.col("percent_space_reclaimable")).otherwise(F.lit(0))).alias("other_reclaimable_pct"),
             F.sum(F.when(other, F.col("number_of_files")).otherwise(F.lit(0))).alias("other_file_count")]
    pivot = usage.groupBy(*SNAP).agg(*aggs)
    limit = F.col("space_limit_bytes")
    out = dest.join(pivot, SNAP, "left")
    return out.select(
        *SNAP, "space_limit_bytes", "space_used_bytes", "space_reclaimable_bytes",
        F.col("number_of_files").alias("total_file_count"),
        F.when(limit > 0, round_dec(F.lit(100.0) * ratio("space_used_bytes", limit), 2)).alias("usage_pct"),
        F.when(limit > 0, round_dec(F.lit(100.0) * ratio(F.col("space_used_bytes") - F.col("space_reclaimable_bytes"),
                                                         limit), 2)).alias("real_usage_pct"),
        *[c for c in pivot.columns if c not in SNAP])


def tablespace_usage(metrics: DataFrame, tablespaces: DataFrame, files: DataFrame) -> DataFrame:
    """Tablespace use with autoextend limits per snapshot.

    ``metrics``: (target_id, collect_time, tablespace_name, used_space,
    tablespace_size, used_percent) in blocks; ``tablespaces``: (target_id,
    tablespace_name, block_size); ``files``: data and temp files (target_id,
    collect_time, tablespace_name, autoextensible, maxbytes, bytes).  The
    maximum size counts a growable file at its limit (its size when the limit
    is 0) and any other file at its size.
    """
    grow = F.col("autoextensible") == "YES"
    limits = files.groupBy(*SNAP, "tablespace_name").agg(
        F.max(F.when(grow, F.lit(1)).otherwise(F.lit(0))).alias("__grow"),
        F.sum(F.when(grow, F.when(F.col("maxbytes") == 0, F.col("bytes")).otherwise(F.col("maxbytes")))
              .otherwise(F.col("bytes"))).alias("max_size_bytes"))
    mb = F.lit(1048576.0)
    joined = (metrics.join(tablespaces, ["target_id", "tablespace_name"], "inner")
              .join(limits, [*SNAP, "tablespace_name"], "left"))
    size_bytes = F.col("tablespace_size") * F.col("block_size")
    return joined.select(
        *SNAP, "tablespace_name", round_dec("used_percent", 2).alias("used_percent"),
        round_dec(F.col("used_space") * F.col("block_size") / mb, 2).alias("used_mb"),
        round_dec(size_bytes / mb, 2).alias("total_mb"),
        F.when(F.col("__grow") == 1, F.lit("YES")).otherwise(F.lit("NO")).alias("autoextend_yn"),
        round_dec(F.coalesce(F.col("max_size_bytes"), size_bytes) / mb, 2).alias("max_size_mb"))
