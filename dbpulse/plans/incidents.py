"""What went wrong and who was involved: unusual load, and the life of every transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbpulse.functions.columns import seconds_between
from dbpulse.operators.counters import counter_deltas

HOUR_SEC = 3600


def hourly_query_rates(instance_history: DataFrame, max_gap_sec: float = 1800.0) -> DataFrame:
    """(target_id, hour, qps) of every finished hour; ``hour`` counts from the epoch.

    An interval belongs to the hour in which it ends; longer gaps than
    ``max_gap_sec`` say nothing about the load.
    """
    cards = (instance_history.where("queries_cum is not null").groupBy("target_id", "collect_time")
             .agg(F.max("queries_cum").alias("queries_cum")))
    hour = F.floor(F.unix_seconds("collect_time") / HOUR_SEC)
    rates = (counter_deltas(cards, ["target_id"], "collect_time", ["queries_cum"], max_gap_sec=max_gap_sec)
             .groupBy("target_id", hour.alias("hour"))
             .agg((F.sum("d_queries_cum").cast("double") / F.sum("elapsed_sec")).alias("qps")))
    newest = cards.groupBy("target_id").agg(F.max(hour).alias("open_hour"))
    return rates.join(newest, "target_id").where("hour < open_hour").drop("open_hour")


def workload_incidents(instance_history: DataFrame, high: float = 2.0, low: float = 0.5, days: int = 7, least_days: int = 3) -> DataFrame:
    """Spells of hours whose query rate is at least ``high`` or at most ``low`` times the usual one.

    Usual is the median of the same hour on the ``days`` days before, if at
    least ``least_days`` of them are known.  One row per unbroken spell:
    target_id, kind, start_hour, hours, extreme_ratio.
    """
    before = Window.partitionBy("target_id", F.col("hour") % 24).orderBy(F.floor(F.col("hour") / 24)).rangeBetween(-days, -1)
    known = hourly_query_rates(instance_history).withColumn("known", F.sort_array(F.collect_list("qps").over(before)))
    n = F.size("known")
    middle = (F.get("known", F.floor((n - 1) / 2).cast("int")) + F.get("known", F.floor(n / 2).cast("int"))) / 2
    rated = known.where(n >= least_days).withColumn("usual", middle).where("usual > 0").withColumn("ratio", F.col("qps") / F.col("usual"))
    kinds = rated.withColumn("kind", F.when(F.col("ratio") >= high, "HIGH").when(F.col("ratio") <= low, "LOW")).where("kind is not null")
    # Hours in a row keep their distance to their place among the hours of their kind.
    spell = F.col("hour") - F.row_number().over(Window.partitionBy("target_id", "kind").orderBy("hour"))
    return (kinds.withColumn("spell", spell).groupBy("target_id", "kind", "spell")
            .agg(F.timestamp_seconds(F.min("hour") * HOUR_SEC).alias("start_hour"), F.count(F.lit(1)).alias("hours"),
                 F.max("ratio").alias("most"), F.min("ratio").alias("least"))
            .select("target_id", "kind", "start_hour", "hours", F.when(F.col("kind") == "HIGH", F.col("most")).otherwise(F.col("least")).alias("extreme_ratio")))


def transaction_profile(session_snapshots: DataFrame, lock_waits: DataFrame) -> DataFrame:
    """Every transaction that a session snapshot showed: its life, its locks, its idleness and whom it blocked."""
    key = ["target_id", "trx_id"]
    idle = F.count(F.when(F.col("command") == "Sleep", 1))
    seen = (session_snapshots.where("trx_id != 0").groupBy(*key).agg(
        F.max_by("user_name", F.struct("collect_time", -F.col("processlist_id"))).alias("user_name"),
        F.min("trx_started").alias("trx_started"), F.max("collect_time").alias("last_seen"),
        F.max("trx_rows_locked").alias("peak_rows_locked"), F.max("trx_rows_modified").alias("peak_rows_modified"),
        (100.0 * idle / F.count(F.lit(1))).alias("idle_pct")))
    waits = (lock_waits.where("waiting_trx_id != blocking_trx_id")
             .select("target_id", F.col("blocking_trx_id").alias("trx_id"), "waiting_trx_id", "collect_time").distinct())
    at_once = waits.groupBy(*key, "collect_time").agg(F.count(F.lit(1)).alias("waiters")).groupBy(*key).agg(F.max("waiters").alias("max_waiters"))
    in_all = waits.select(*key, "waiting_trx_id").distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("blocked_trx_count"))
    return seen.join(in_all.join(at_once, key), key, "left").select(
        *key, "user_name", "trx_started", "last_seen", F.greatest(seconds_between("last_seen", "trx_started"), F.when(F.col("trx_started").isNotNull(), 0.0)).alias("duration_sec"),
        "peak_rows_locked", "peak_rows_modified", "idle_pct",
        F.coalesce("blocked_trx_count", F.lit(0).cast("bigint")).alias("blocked_trx_count"),
        F.coalesce("max_waiters", F.lit(0).cast("bigint")).alias("max_waiters"))
