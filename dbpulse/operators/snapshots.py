"""Snapshot selection: newest snapshot per target, anchored lookbacks, freshness.

Anchors are per-target aggregates (one row per target), so joining them back
to the fact rows is a broadcast hash join chosen by adaptive execution from
the measured size; the fact side is never shuffled by target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def newest_per_key(df: DataFrame, keys: Sequence[str] = ("target_id",), time_col: str = "collect_time",
                   name: str = "newest_time") -> DataFrame:
    """One row per key with its greatest time; of a table partitioned by ``collect_date`` only newest days are read for it."""
    if "collect_date" in df.columns:
        days = df.groupBy(*keys).agg(F.max("collect_date").alias("day")).agg(F.collect_set("day")).scalar()
        df = df.where(F.array_contains(days, F.col("collect_date")))
    return df.groupBy(*keys).agg(F.max(time_col).alias(name))


def on_days(df: DataFrame, newest: DataFrame, name: str, seconds: float = 0.0) -> DataFrame:
    """Drop the days that no key's lookback from ``name`` touches, if the table is partitioned by ``collect_date``.

    The days come from a scalar subquery, so partitions are pruned at the scan;
    a server that stopped long ago adds its own last days and no others.
    """
    if "collect_date" not in df.columns:
        return df
    start = F.col(name) - F.make_dt_interval(secs=F.lit(float(seconds)))
    days = newest.select(F.explode(F.sequence(F.to_date(start), F.to_date(name))).alias("day")).agg(F.collect_set("day")).scalar()
    return df.where(F.array_contains(days, F.col("collect_date")))


def latest_snapshot(df: DataFrame, keys: Sequence[str] = ("target_id",),
                    time_col: str = "collect_time") -> DataFrame:
    """Rows at each key's newest time."""
    newest = newest_per_key(df, keys, time_col, "__newest")
    return (on_days(df, newest, "__newest").join(newest, list(keys), "inner")
            .where(F.col(time_col) == F.col("__newest")).drop("__newest"))


def anchored_lookback(df: DataFrame, seconds: float, keys: Sequence[str] = ("target_id",),
                      time_col: str = "collect_time", anchor_col: str | None = None) -> DataFrame:
    """Rows with ``time >= key's newest time - seconds``.

    The anchor is the data's own newest time, so clock skew between the
    monitored server and the analytics cluster never empties the window.
    With ``anchor_col`` the newest time is kept as that column.
    """
    name = anchor_col or "__newest"
    newest = newest_per_key(df, keys, time_col, name)
    bound = F.col(name) - F.make_dt_interval(secs=F.lit(float(seconds)))
    out = on_days(df, newest, name, seconds).join(newest, list(keys), "inner").where(F.col(time_col) >= bound)
    return out if anchor_col else out.drop(name)


def latest_fresh_snapshot(df: DataFrame, heartbeat: DataFrame, max_lag_sec: float = 8.0,
                          keys: Sequence[str] = ("target_id",), time_col: str = "collect_time") -> DataFrame:
    """Rows at the target's newest time, provided that time is at most
    ``max_lag_sec`` older than the target's newest heartbeat time."""
    beat = newest_per_key(heartbeat, keys, "collect_time", "__beat")
    df = on_days(df, beat.select(*keys, F.date_add(F.to_date("__beat"), 1).cast("timestamp").alias("__beat")), "__beat", 2 * 86400 + max_lag_sec)
    mine = newest_per_key(df, keys, time_col, "__mine")
    ok = (mine.join(beat, list(keys), "inner")
          .where(F.col("__mine") >= F.col("__beat") - F.make_dt_interval(secs=F.lit(float(max_lag_sec)))))
    return (on_days(df, ok, "__mine").join(ok, list(keys), "inner")
            .where(F.col(time_col) == F.col("__mine")).drop("__mine", "__beat"))


def global_max(df: DataFrame, time_col: str) -> Column:
    """The greatest ``time_col`` of a table, as a scalar subquery column."""
    if "collect_date" in df.columns and time_col == "collect_time":
        df = df.where(F.col("collect_date") == df.agg(F.max("collect_date")).scalar())
    return df.agg(F.max(time_col)).scalar()
