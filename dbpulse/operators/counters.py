"""Consecutive-snapshot pairing and reset-safe counter deltas.

Snapshots of cumulative counters are paired with the entity's previous
snapshot (its latest earlier row).  A plain ``lag`` over a window partitioned
by target would put a busy target's whole history in one task, so the
pairing is split by UTC day: ``lag`` runs inside (entity, day) partitions and
the first row of a day is fed the last row of the entity's previous active
day through a small day-level table.  The result is the same as one
whole-history ``lag`` but no task holds more than one entity-day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dbpulse.functions.columns import clamp_delta, seconds_between

_DAY = "__day"
_MARK = "__carry"
# Lookbacks up to this long hold a bounded number of snapshots per entity, so
# one plain ``lag`` per entity is enough; longer or unbounded histories are
# paired inside (entity, day) partitions.
BOUNDED_LOOKBACK_SEC = 2 * 86400


def split_needed(lookback_sec: float | None) -> bool:
    """Whether pairing over this lookback should be split by day."""
    return lookback_sec is None or lookback_sec > BOUNDED_LOOKBACK_SEC


def previous_rows(df: DataFrame, keys: Sequence[str], time_col: str, cols: Sequence[str],
                  prefix: str = "prev_", split_by_day: bool = True) -> DataFrame:
    """Add ``prev_<time_col>`` and ``prev_<col>`` from each entity's latest earlier row.

    ``keys`` identify the entity (NULL is a value of its own, as in a window
    partition).  Rows must be unique per (keys, time_col).  The first row of an
    entity gets NULL ``prev_`` columns.
    """
    keys = list(keys)
    cols = [c for c in cols if c != time_col]
    prev_time = prefix + time_col
    if not split_by_day:
        w = Window.partitionBy(*keys).orderBy(time_col)
        out = df.withColumn(prev_time, F.lag(time_col).over(w))
        for c in cols:
            out = out.withColumn(prefix + c, F.lag(c).over(w))
        return out

    base = df.withColumn(_DAY, F.to_date(F.col(time_col))).withColumn(_MARK, F.lit(False))
    # Last row of every (entity, day), shipped to the entity's next active day.
    # One max_by per column (not one over a struct) keeps the aggregation buffers
    # fixed-width, so this runs as a hash aggregate with map-side combining.
    last = (base.groupBy(*keys, _DAY)
            .agg(F.max(time_col).alias(time_col), *[F.max_by(c, F.col(time_col)).alias(c) for c in cols]))
    next_day = F.lead(_DAY).over(Window.partitionBy(*keys).orderBy(_DAY))
    carry = (last.withColumn("__next", next_day)
             .where(F.col("__next").isNotNull())
             .select(*keys, F.col("__next").alias(_DAY), time_col, *cols)
             .withColumn(_MARK, F.lit(True)))
    other = [c for c in base.columns if c not in set(keys) | {_DAY, _MARK, time_col, *cols}]
    for c in other:
        carry = carry.withColumn(c, F.lit(None).cast(base.schema[c].dataType))
    both = base.unionByName(carry.select(*base.columns))
    w = Window.partitionBy(*keys, _DAY).orderBy(time_col, F.col(_MARK).desc())
    out = both.withColumn(prev_time, F.lag(time_col).over(w))
    for c in cols:
        out = out.withColumn(prefix + c, F.lag(c).over(w))
    return out.where(~F.col(_MARK)).drop(_DAY, _MARK)


def counter_deltas(df: DataFrame, keys: Sequence[str], time_col: str, counters: Sequence[str],
                   max_gap_sec: float | None = None,
                   delta_prefix: str = "d_", split_by_day: bool = True,
                   keep_prev: bool = False) -> DataFrame:
    """Per-interval deltas of cumulative counters between consecutive snapshots.

    ``d_<counter> = greatest(current - previous, 0)`` (a restart or truncation
    gives 0, a NULL side gives 0), ``elapsed_sec`` is the fractional seconds
    between the two rows.  The first row of an entity is dropped, and so is
    every row whose interval exceeds ``max_gap_sec`` when given.  Other columns
    (gauges) are carried from the later row unchanged.
    """
    paired = previous_rows(df, keys, time_col, list(counters), split_by_day=split_by_day)
    return deltas_of_pairs(paired, time_col, counters, max_gap_sec, delta_prefix, keep_prev)


def deltas_of_pairs(paired: DataFrame, time_col: str, counters: Sequence[str], max_gap_sec: float | None = None,
                    delta_prefix: str = "d_", keep_prev: bool = False) -> DataFrame:
    """``counter_deltas`` of rows that have their previous row beside them, as ``prev_`` columns."""
    prev_time = "prev_" + time_col
    out = paired.where(F.col(prev_time).isNotNull()).withColumn(
        "elapsed_sec", seconds_between(F.col(time_col), F.col(prev_time)))
    if max_gap_sec is not None:
        out = out.where(F.col("elapsed_sec") <= F.lit(float(max_gap_sec)))
    for c in counters:
        out = out.withColumn(delta_prefix + c, clamp_delta(F.col(c), F.col("prev_" + c)))
    if not keep_prev:
        out = out.drop(*["prev_" + c for c in counters])
    return out


def running_total(df: DataFrame, keys: Sequence[str], time_col: str, value: str, out: str) -> DataFrame:
    """Add ``out``, the sum of ``value`` over each entity's rows up to this one.

    The sum runs inside (entity, day) partitions; what earlier days add comes
    from a table with one row per day, so no task holds a whole history.
    """
    keys, dated = list(keys), df.withColumn(_DAY, F.to_date(F.col(time_col)))
    days = dated.groupBy(*keys, _DAY).agg(F.sum(value).alias("__sum"))
    before = Window.partitionBy(*keys).orderBy(_DAY).rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select(*keys, _DAY, F.coalesce(F.sum("__sum").over(before), F.lit(0)).alias("__offset"))
    here = Window.partitionBy(*keys, _DAY).orderBy(time_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (dated.join(offsets, [*keys, _DAY]).withColumn(out, F.col("__offset") + F.sum(value).over(here))
            .drop("__offset", _DAY))
