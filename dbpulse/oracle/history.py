"""Oracle servers over time: where their time went, which plans got slower, when their redo logs switched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbpulse.functions.columns import ratio
from dbpulse.operators.counters import counter_deltas, running_total
from dbpulse.oracle.transforms import SNAP, os_cpu_stats, os_memory_stats

# Column of the wide row -> cumulative statistic.
WORKLOAD_STATISTICS = {
    "user_calls_cum": "user calls", "user_commits_cum": "user commits", "user_rollbacks_cum": "user rollbacks",
    "execute_count_cum": "execute count", "parse_total_cum": "parse count (total)", "parse_hard_cum": "parse count (hard)",
    "logical_reads_cum": "session logical reads", "physical_reads_cum": "physical reads", "sorts_disk_cum": "sorts (disk)",
    "redo_size_cum": "redo size", "redo_writes_cum": "redo writes",
}
TIME_MODEL_STATISTICS = {
    "db_time_us_cum": "DB time", "db_cpu_us_cum": "DB CPU", "sql_elapsed_us_cum": "sql execute elapsed time",
    "parse_elapsed_us_cum": "parse time elapsed", "hard_parse_elapsed_us_cum": "hard parse elapsed time", "background_cpu_us_cum": "background cpu time",
}
SYSTEM_SCHEMAS = ["SYS", "SYSTEM", "DBSNMP"]


def _pivot(system_stats: DataFrame, source: str, names: dict[str, str]) -> DataFrame:
    return system_stats.where(F.col("source") == source).groupBy(*SNAP).agg(
        *[F.max(F.when(F.col("name") == name, F.col("value"))).alias(out) for out, name in names.items()])


def stat_pivots(system_stats: DataFrame) -> DataFrame:
    """One wide row per snapshot: OS CPU times and memory, workload and redo counters, time model, and totals of them."""
    os_rows = system_stats.where("source = 'OSSTAT'").select(*SNAP, F.col("name").alias("stat_name"), "value")
    wide = os_cpu_stats(os_rows)
    for part in (os_memory_stats(os_rows), _pivot(system_stats, "SYSSTAT", WORKLOAD_STATISTICS), _pivot(system_stats, "TIME_MODEL", TIME_MODEL_STATISTICS)):
        wide = wide.join(part, SNAP, "full")
    waits = system_stats.where("source = 'WAIT_EVENT' and wait_class != 'Idle'").groupBy(*SNAP, "name").agg(F.max("value").alias("value"))
    return (wide.join(waits.groupBy(*SNAP).agg(F.sum("value").alias("wait_us_cum")), SNAP, "full")
            .withColumn("transactions_cum", F.coalesce("user_commits_cum", F.lit(0)) + F.coalesce("user_rollbacks_cum", F.lit(0))))


def time_profile(system_stats: DataFrame, max_gap_sec: float = 1800.0) -> DataFrame:
    """Per server and hour: seconds on the CPU and in every class of waiting, their shares, and the event that took most."""
    cpu = (F.col("source") == "TIME_MODEL") & (F.col("name") == "DB CPU")
    waiting = (F.col("source") == "WAIT_EVENT") & (F.col("wait_class") != "Idle")
    rows = (system_stats.where(cpu | waiting).withColumn("time_class", F.when(cpu, "CPU").otherwise(F.col("wait_class")))
            .groupBy(*SNAP, "source", "name").agg(F.max("time_class").alias("time_class"), F.max("value").alias("value")))
    spent = counter_deltas(rows, ["target_id", "source", "name"], "collect_time", ["value"], max_gap_sec=max_gap_sec)
    hour = ["target_id", "hour"]
    events = (spent.groupBy("target_id", F.date_trunc("hour", "collect_time").alias("hour"), "time_class", "name")
              .agg(F.sum("d_value").alias("us")))
    classes = events.groupBy(*hour, "time_class").agg(F.sum("us").alias("us"), F.min(F.struct(-F.col("us"), "name"))["name"].alias("top_event"))
    return (classes.join(classes.groupBy(*hour).agg(F.sum("us").alias("all_us")), hour)
            .select(*hour, "time_class", (F.col("us").cast("double") / 1_000_000).alias("seconds"),
                    (100.0 * ratio("us", "all_us")).alias("share_pct"), "top_event"))


def plan_regressions(oracle_sql: DataFrame, factor: float = 2.0) -> DataFrame:
    """Statements whose current plan takes more than ``factor`` times as long as the best of their other plans."""
    entity = ["target_id", "sql_id", "child_number", "plan_hash_value"]
    rows = (oracle_sql.where(~F.coalesce(F.col("parsing_schema").isin(SYSTEM_SCHEMAS), F.lit(False))).groupBy(*entity, "collect_time")
            .agg(F.max("executions_cum").alias("executions"), F.max("elapsed_us_cum").alias("elapsed")))
    ran = F.col("d_executions") > 0
    plans = (counter_deltas(rows, entity, "collect_time", ["executions", "elapsed"])
             .groupBy("target_id", "sql_id", F.col("plan_hash_value").alias("plan"))
             .agg(F.sum("d_executions").cast("decimal(38,0)").alias("executions"), F.sum("d_elapsed").alias("elapsed"),
                  F.max(F.when(ran, F.col("collect_time"))).alias("last_run")).where("executions > 0")
             .withColumn("avg_ms", F.col("elapsed").cast("double") / F.col("executions").cast("double") / 1000))
    newest_first = Window.partitionBy("target_id", "sql_id").orderBy(F.desc("last_run"), "plan")
    placed = plans.withColumn("place", F.row_number().over(newest_first)).withColumn("row", F.struct("avg_ms", "plan", "executions"))
    both = placed.groupBy("target_id", "sql_id").agg(
        F.max(F.when(F.col("place") == 1, F.col("row"))).alias("current"), F.min(F.when(F.col("place") > 1, F.col("row"))).alias("best"))
    return both.where(F.col("current.avg_ms") > factor * F.col("best.avg_ms")).select(
        "target_id", "sql_id", F.col("current.plan").alias("current_plan"), F.col("current.executions").alias("current_executions"),
        F.col("current.avg_ms").alias("current_avg_ms"), F.col("best.plan").alias("best_plan"), F.col("best.executions").alias("best_executions"),
        F.col("best.avg_ms").alias("best_avg_ms"),
        (F.col("current.executions").cast("double") * (F.col("current.avg_ms") - F.col("best.avg_ms")) / 1000).alias("lost_sec"))


def redo_switches(system_stats: DataFrame, log_bytes: int = 512 * 1024 * 1024) -> DataFrame:
    """When each server's redo logs of ``log_bytes`` were full: target_id, sequence, switch_time, interval_sec.

    Redo written is summed over restarts, so every switch has a number of its
    own; within a snapshot's interval it is taken to grow evenly.  The first
    switch has no interval.
    """
    written = (system_stats.where("source = 'SYSSTAT' and name = 'redo size'").groupBy(*SNAP).agg(F.max("value").alias("redo")))
    deltas = counter_deltas(written, ["target_id"], "collect_time", ["redo"])
    total = running_total(deltas, ["target_id"], "collect_time", "d_redo", "total")
    before, full = F.col("total") - F.col("d_redo"), F.lit(log_bytes)
    first, last = F.floor(before / full) + 1, F.floor(F.col("total") / full)
    start, end = F.unix_micros("prev_collect_time"), F.unix_micros("collect_time")
    filled = total.where(last >= first).withColumn("sequence", F.explode(F.sequence(first, last)))
    share = (F.col("sequence") * full - before).cast("double") / F.col("d_redo").cast("double")
    times = filled.select("target_id", "sequence", F.timestamp_micros((start + share * (end - start)).cast("bigint")).alias("switch_time"))
    # The switch before is the one with the number before: a join on it needs no server's history in one task.
    earlier = times.select("target_id", (F.col("sequence") + 1).alias("sequence"), F.unix_micros("switch_time").alias("earlier"))
    return times.join(earlier, ["target_id", "sequence"], "left").select(
        "target_id", "sequence", "switch_time", ((F.unix_micros("switch_time") - F.col("earlier")) / 1_000_000).alias("interval_sec"))
