"""Per-minute trends over the last 24 hours (and other lookbacks) per target.

Shape of every trend: anchored lookback -> consecutive deltas per entity with
a gap guard -> minute bucket of the later row -> drop the open minute ->
ratio of sums per (target, minute).  The minute aggregation is keyed by
(target, minute), so even one very busy target spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbpulse.functions.columns import COUNTER, DEC, five_sec_bucket, minute_bucket, ratio, round_dec
from dbpulse.operators.counters import counter_deltas, split_needed
from dbpulse.operators.snapshots import anchored_lookback, newest_per_key, on_days
from dbpulse.operators.spine import minute_grid
from dbpulse.plans.now import WORKLOAD_COUNTERS, status_window

DAY_SEC = 24 * 3600


def closed_minute_deltas(rows: DataFrame, entity: list[str], counters: list[str], max_gap_sec: float,
                         lookback_sec: float | None = DAY_SEC, copies: bool = False) -> DataFrame:
    """Kept deltas with their ``bucket_time``; minutes at or after the target's newest minute dropped.

    ``copies`` says that rows may be stored twice: they are dropped within the lookback only.
    """
    if lookback_sec is None:
        window = rows.join(newest_per_key(rows, name="__newest"), ["target_id"], "inner")
    else:
        window = anchored_lookback(rows, lookback_sec, anchor_col="__newest")
    window = window.dropDuplicates(["target_id", *entity, "collect_time"]) if copies else window
    d = counter_deltas(window, ["target_id", *entity], "collect_time", counters, max_gap_sec=max_gap_sec,
                       split_by_day=split_needed(lookback_sec))
    d = d.withColumn("bucket_time", minute_bucket("collect_time"))
    return d.where(F.col("bucket_time") < minute_bucket("__newest")).drop("__newest")


def _sum(c: str):
    return F.sum("d_" + c)


def workload_minutes(status_counters: DataFrame, lookback_sec: float | None = DAY_SEC) -> DataFrame:
    """Per (target, closed minute): workload rates as ratios of summed deltas to summed seconds."""
    snaps = status_window(status_counters, lookback_sec)
    d = counter_deltas(snaps, ["target_id"], "collect_time", list(WORKLOAD_COUNTERS), max_gap_sec=15,
                       split_by_day=split_needed(lookback_sec))
    d = d.withColumn("bucket_time", minute_bucket("collect_time"))
    return workload_minute_rates(d.where(F.col("bucket_time") < minute_bucket("__newest")))


def workload_minute_rates(d: DataFrame) -> DataFrame:
    """Minute aggregation of kept status deltas (shared by the batch and streaming forms)."""
    agg = d.groupBy("target_id", "bucket_time").agg(
        F.sum("elapsed_sec").alias("el"),
        *[_sum(c).alias(c) for c in WORKLOAD_COUNTERS],
        F.avg("THREADS_RUNNING").alias("running"), F.avg("THREADS_CONNECTED").alias("connected"))
    el = F.col("el")

    def rate(num, scale=2):
        return round_dec(ratio(num, el), scale)

    hit = F.lit(100.0) * ratio(F.col("INNODB_BUFFER_POOL_READ_REQUESTS") - F.col("INNODB_BUFFER_POOL_READS"),
                               "INNODB_BUFFER_POOL_READ_REQUESTS")
    return agg.select(
        "target_id", "bucket_time", rate(F.col("QUERIES")).alias("qps"),
        rate(F.col("COM_COMMIT") + F.col("COM_ROLLBACK")).alias("tps"), rate(F.col("COM_SELECT")).alias("select_per_sec"),
        rate(F.col("COM_INSERT") + F.col("COM_UPDATE") + F.col("COM_DELETE")).alias("dml_per_sec"),
        rate(F.col("SLOW_QUERIES")).alias("slow_per_sec"),
        rate(F.col("BYTES_SENT") / F.lit(1048576.0), 3).alias("net_sent_mb_per_sec"),
        round_dec(hit, 2).alias("buffer_hit_pct"), F.round("running", 2).cast(DEC).alias("avg_threads_running"),
        F.round("connected", 2).cast(DEC).alias("avg_threads_connected"))


def workload_trend(status_counters: DataFrame) -> DataFrame:
    """Per target and closed minute over 24 hours: workload rates and averaged gauges."""
    return workload_minutes(status_counters, DAY_SEC)


# Activity class of a session from its wait class.
ACTIVITY_CLASSES = ["ON CPU", "IO", "LOCK", "CONCURRENCY", "OTHER"]


def activity_class(wait_class_col: str = "wait_class"):
    wc = F.col(wait_class_col)
    return (F.when(wc.isNull(), F.lit("ON CPU"))
            .when(wc.isin("IO_FILE", "IO_TABLE", "IO"), F.lit("IO"))
            .when(wc == F.lit("LOCK"), F.lit("LOCK"))
            .when(wc.isin("MUTEX", "RWLOCK", "COND", "SYNCH"), F.lit("CONCURRENCY"))
            .otherwise(F.lit("OTHER")))


def session_trend(active_sessions: DataFrame, status_counters: DataFrame) -> DataFrame:
    """Gap-free 24 h x 5 class grid of average active sessions per target, zero-filled."""
    ends = newest_per_key(status_counters, name="__newest").select(
        "target_id", minute_bucket("__newest").alias("__end"))
    grid = minute_grid(ends, "__end", 24 * 60, ACTIVITY_CLASSES)
    counts = (on_days(active_sessions, ends, "__end", DAY_SEC).join(ends, ["target_id"], "inner")
              .where((F.col("collect_time") >= F.col("__end") - F.make_dt_interval(hours=F.lit(24)))
                     & (F.col("collect_time") < F.col("__end")))
              .groupBy("target_id", minute_bucket("collect_time").alias("bucket_time"),
                       activity_class().alias("activity_class"))
              .agg(F.count(F.lit(1)).alias("__n")))
    out = grid.join(counts, ["target_id", "bucket_time", "activity_class"], "left")
    return out.select("target_id", "bucket_time", "activity_class",
                      round_dec(F.coalesce(F.col("__n"), F.lit(0)) / F.lit(60.0), 2).alias("avg_active_sessions"))


def buffer_pool_trend(pools: DataFrame) -> DataFrame:
    """Per target and closed minute: pool-summed hit, dirty, free ratios and page rates."""
    counters = ["number_pages_read_cum", "number_pages_get_cum", "number_pages_written_cum"]
    d = closed_minute_deltas(pools, ["pool_id"], counters, 30)
    snap = d.groupBy("target_id", "collect_time", "bucket_time").agg(
        _sum("number_pages_read_cum").alias("reads"), _sum("number_pages_get_cum").alias("gets"),
        _sum("number_pages_written_cum").alias("written"), F.max("elapsed_sec").alias("snap_elapsed"),
        round_dec(F.lit(100.0) * ratio(F.sum("modified_database_pages"), F.sum("database_pages")), 2).alias("dirty"),
        round_dec(F.lit(100.0) * ratio(F.sum("free_buffers"), F.sum("pool_size_pages")), 2).alias("free"))
    agg = snap.groupBy("target_id", "bucket_time").agg(
        F.sum("reads").alias("reads"), F.sum("gets").alias("gets"), F.sum("written").alias("written"),
        F.sum("snap_elapsed").alias("el"), F.avg("dirty").alias("dirty"), F.avg("free").alias("free"))
    return agg.select(
        "target_id", "bucket_time",
        round_dec(F.lit(100.0) * (F.lit(1.0) - ratio("reads", "gets")), 2).alias("hit_pct"),
        # Means of decimal snapshot values stay exact, so ties round away from zero.
        F.round("dirty", 2).cast(DEC).alias("avg_dirty_pct"), F.round("free", 2).cast(DEC).alias("avg_free_pct"),
        round_dec(ratio("reads", "el"), 2).alias("disk_reads_per_sec"),
        round_dec(ratio("written", "el"), 2).alias("pages_written_per_sec"))


def sql_trend(digests: DataFrame) -> DataFrame:
    """Per target and closed minute: executions, executions/s, average active statements, latency."""
    counters = ["count_star_cum", "sum_timer_wait_ps_cum", "sum_no_index_used_cum"]
    d = closed_minute_deltas(digests, ["schema_name", "digest"], counters, 120, copies=True)
    agg = d.groupBy("target_id", "bucket_time").agg(
        _sum("count_star_cum").alias("n"), _sum("sum_timer_wait_ps_cum").alias("t"),
        _sum("sum_no_index_used_cum").alias("ni"))
    return agg.select(
        "target_id", "bucket_time", F.col("n").cast(COUNTER).alias("exec_count"),
        round_dec(F.col("n") / F.lit(60.0), 2).alias("exec_per_sec"),
        round_dec(F.col("t").cast("double") / F.lit(1e12) / F.lit(60.0), 3).alias("avg_active_sql"),
        round_dec(ratio(F.col("t").cast("double") / F.lit(1e9), "n"), 3).alias("avg_elapsed_ms"),
        round_dec(F.col("ni") / F.lit(60.0), 2).alias("no_index_per_sec"))


def file_io_trend(file_rows: DataFrame) -> DataFrame:
    """Per target and closed minute: file IOPS, throughput and count-weighted latency."""
    counters = ["count_read_cum", "count_write_cum", "count_misc_cum", "sum_bytes_read_cum", "sum_bytes_write_cum",
                "sum_timer_read_ps_cum", "sum_timer_write_ps_cum", "sum_timer_misc_ps_cum"]
    d = closed_minute_deltas(file_rows, ["event_name"], counters, 120)
    agg = d.groupBy("target_id", "bucket_time").agg(*[_sum(c).alias(c) for c in counters])
    per_min = lambda c: F.col(c).cast("double") / F.lit(60.0)
    return agg.select(
        "target_id", "bucket_time",
        round_dec((F.col("count_read_cum") + F.col("count_write_cum")) / F.lit(60.0), 1).alias("iops"),
        round_dec(per_min("count_read_cum"), 1).alias("read_iops"),
        round_dec(per_min("count_write_cum"), 1).alias("write_iops"),
        round_dec(per_min("count_misc_cum"), 1).alias("misc_iops"),
        round_dec(per_min("sum_bytes_read_cum") / F.lit(1048576.0), 3).alias("read_mb_per_sec"),
        round_dec(per_min("sum_bytes_write_cum") / F.lit(1048576.0), 3).alias("write_mb_per_sec"),
        round_dec(ratio("sum_timer_read_ps_cum", "count_read_cum") / F.lit(1e9), 3).alias("avg_read_ms"),
        round_dec(ratio("sum_timer_write_ps_cum", "count_write_cum") / F.lit(1e9), 3).alias("avg_write_ms"),
        round_dec(ratio("sum_timer_misc_ps_cum", "count_misc_cum") / F.lit(1e9), 3).alias("avg_misc_ms"))


def table_lock_trend(lock_rows: DataFrame) -> DataFrame:
    """Per target and closed minute: table lock waits per second and weighted average wait."""
    counters = ["count_star_cum", "count_read_cum", "count_write_cum", "sum_timer_wait_ps_cum"]
    d = closed_minute_deltas(lock_rows, ["object_schema", "table_name"], counters, 120)
    agg = d.groupBy("target_id", "bucket_time").agg(*[_sum(c).alias(c) for c in counters])
    return agg.select(
        "target_id", "bucket_time",
        round_dec(F.col("count_star_cum") / F.lit(60.0), 2).alias("lock_wait_per_sec"),
        round_dec(F.col("count_read_cum") / F.lit(60.0), 2).alias("read_lock_per_sec"),
        round_dec(F.col("count_write_cum") / F.lit(60.0), 2).alias("write_lock_per_sec"),
        round_dec(ratio("sum_timer_wait_ps_cum", "count_star_cum") / F.lit(1e9), 3).alias("avg_lock_wait_ms"))


def os_resource_trend(host_samples: DataFrame, as_of: Column) -> DataFrame:
    """Last hour of CPU and memory averages per 5-second bucket, side by side.

    One conditional aggregation per (target, bucket) replaces a full outer
    join of a CPU and a memory aggregate: one shuffle instead of three.
    """
    rows = (host_samples.withColumn("as_of", as_of)
            .where(F.col("collect_time") >= F.col("as_of") - F.make_dt_interval(mins=F.lit(60))))
    cpu = F.col("kind") == F.lit("cpu")
    mem = F.col("kind") == F.lit("memory")
    agg = rows.groupBy("target_id", five_sec_bucket("collect_time").alias("bucket_time")).agg(
        F.avg(F.when(cpu, F.col("cpu_usage_pct"))).alias("cpu_usage_pct"),
        F.avg(F.when(cpu, F.col("cpu_iowait_pct"))).alias("cpu_iowait_pct"),
        F.avg(F.when(cpu, F.col("load_avg_1m"))).alias("load_avg_1m"),
        F.avg(F.when(mem, F.col("mem_used_pct"))).alias("mem_used_pct"),
        F.avg(F.when(mem, F.col("swap_used_pct"))).alias("swap_used_pct"),
        F.max(cpu | mem).alias("__any"))
    return agg.where(F.col("__any")).drop("__any")


def variable_drift(variables: DataFrame, days: int = 30) -> DataFrame:
    """Every setting change per target within ``days``: value differs from the previous one, NULL-safe."""
    from dbpulse.operators.counters import previous_rows

    window = anchored_lookback(variables, days * 86400)
    paired = previous_rows(window, ["target_id", "variable_name"], "collect_time", ["variable_value"])
    changed = paired.where(F.col("prev_collect_time").isNotNull() & F.col("prev_variable_value").isNotNull()
                           & ~F.col("variable_value").eqNullSafe(F.col("prev_variable_value")))
    return changed.select("target_id", "variable_name", "collect_time", "prev_collect_time",
                          F.col("prev_variable_value").alias("prev_value"), "variable_value")
