"""Gap-free time grids, built per target from a one-row-per-target anchor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def minute_grid(anchors: DataFrame, end_col: str, minutes: int, classes: Sequence[str] | None = None,
                bucket_col: str = "bucket_time", class_col: str = "activity_class") -> DataFrame:
    """Every minute in ``[end - minutes, end)`` per anchor row, times ``classes``.

    The grid is generated where the anchor row lives (``explode`` of a
    ``sequence``), so it scales with the number of targets, not the driver.
    """
    start = F.col(end_col) - F.make_dt_interval(mins=F.lit(minutes))
    last = F.col(end_col) - F.make_dt_interval(mins=F.lit(1))
    step = F.make_dt_interval(mins=F.lit(1))
    grid = anchors.withColumn(bucket_col, F.explode(F.sequence(start, last, step))).drop(end_col)
    if classes:
        grid = grid.withColumn(class_col, F.explode(F.array(*[F.lit(c) for c in classes])))
    return grid
