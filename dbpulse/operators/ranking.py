"""Rankings and top-N per group.

``row_number`` over a window whose partition includes the snapshot time, so
each ranked group is one snapshot of one target; filtering on the rank lets
Catalyst insert a ``WindowGroupLimit`` that trims rows before the sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_by(df: DataFrame, partition: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Add a 1-based ``row_number`` in ``order`` within each partition group."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))


def top_n(df: DataFrame, partition: Sequence[str], order: Sequence[Column], n: int,
          name: str = "rank") -> DataFrame:
    """Rows ranking ``<= n`` in ``order`` within each group, with their rank."""
    return rank_by(df, partition, order, name).where(F.col(name) <= F.lit(n))


def multi_metric_top_n(df: DataFrame, partition: Sequence[str], metrics: dict[str, Sequence[Column]],
                       n: int) -> DataFrame:
    """Rows ranking ``<= n`` by any of several orders; every rank is kept."""
    out = df
    cond = None
    for name, order in metrics.items():
        out = rank_by(out, partition, order, name)
        c = F.col(name) <= F.lit(n)
        cond = c if cond is None else cond | c
    return out.where(cond)
