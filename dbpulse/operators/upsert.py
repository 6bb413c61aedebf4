"""Set-based upsert of a batch into a keyed table (no per-row round trips).

``update`` mode: a matching key takes the batch row (every non-key column, or
only ``update_cols``); ``ignore`` mode: a matching key keeps the stored row.
Duplicate keys inside one batch are resolved first by an explicit order, so
the result never depends on arrival order.  The per-key pick is a
``max_by``/``min_by`` aggregate, which combines partially before the
shuffle, so a key repeated many times in a batch costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Column | str, newest: bool = True) -> DataFrame:
    """One row per key: the row with the greatest (``newest``) or least ``order`` value.

    ``order`` may be a struct to order by several columns.
    """
    keys = list(keys)
    cols = [c for c in df.columns if c not in keys]
    order_col = F.col(order) if isinstance(order, str) else order
    pick = F.max_by if newest else F.min_by
    packed = pick(F.struct(*[F.col(c) for c in cols]), order_col).alias("__row")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col("__row." + c).alias(c) for c in cols])


def upsert_update(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Column | str,
                  update_cols: Sequence[str] | None = None) -> DataFrame:
    """Merge ``batch`` into ``target``; batch rows win on matching keys.

    With ``update_cols=None`` every non-key column is replaced; with a list
    only those columns are, the rest keep the stored value.
    """
    keys = list(keys)
    win = pick_per_key(batch, keys, order, newest=True).select(*target.columns)
    untouched = target.join(win.select(*keys), keys, "left_anti")
    if update_cols is None:
        return untouched.unionByName(win)
    keep = [c for c in target.columns if c not in keys and c not in set(update_cols)]
    old = target.select(*keys, F.lit(True).alias("__hit"), *[F.col(c).alias("__old_" + c) for c in keep])
    merged = win.join(old, keys, "left").select(
        *[F.when(F.col("__hit"), F.col("__old_" + c)).otherwise(F.col(c)).alias(c) if c in keep
          else F.col(c) for c in target.columns])
    return untouched.unionByName(merged)


def upsert_ignore(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """Insert batch rows whose key is absent from ``target``; first row per key wins."""
    keys = list(keys)
    first = pick_per_key(batch, keys, order, newest=False).select(*target.columns)
    return target.unionByName(first.join(target.select(*keys), keys, "left_anti"))
