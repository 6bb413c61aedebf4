"""Positions of regular-expression matches as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN_TYPE = "array<struct<start:int,end:int,hit:string>>"


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def with_match_spans(df: DataFrame, text: str, pattern: str, out: str) -> DataFrame:
    """Add ``out``: the leftmost non-overlapping matches of ``pattern`` in ``text``.

    Each is (start, end, hit) in code points, end exclusive.  The text between
    two matches and the matches themselves tile the text, so a running sum of
    both lengths gives every position.  Steps stand in columns of their own:
    Spark then evaluates each regular expression once per row.
    """
    return (
        df.withColumn("_hits", F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0)))
        .withColumn("_gaps", F.when(F.size("_hits") > 0, F.split(F.col(text), pattern, -1)))
        .withColumn(out, match_spans(F.col("_hits"), F.col("_gaps")))
        .drop("_hits", "_gaps")
    )


def match_spans(hits: Column, gaps: Column) -> Column:
    """Spans from the matches of a pattern and the text pieces between them."""
    lengths = F.zip_with(F.slice(gaps, 1, F.size(hits)), hits,
                         lambda gap, hit: F.coalesce(F.length(gap) + F.length(hit), F.lit(0)))
    ends = F.aggregate(
        lengths, F.array(F.lit(0)),
        lambda acc, step: F.concat(acc, F.array(F.coalesce(F.element_at(acc, -1) + step, F.lit(0)))))
    spans = F.zip_with(F.slice(ends, 2, F.size(hits)), hits,
                       lambda end, hit: F.struct((end - F.length(hit)).alias("start"), end.alias("end"),
                                                 hit.alias("hit")))
    return F.when(F.size(hits) > 0, spans).otherwise(F.array()).cast(SPAN_TYPE)
