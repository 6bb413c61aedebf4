"""Collection-side helpers: read a monitored server, shape and stamp the rows.

A collection job reads one dataset from a monitored database over JDBC,
binds the result to the landed table's column list by position, applies the
table's types, trims text, applies the null policy of its sink, stamps one
collection time on the whole batch.  ``plans.collection`` does this for every module and
reports a health row for each run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_snapshot(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None,
                  fetch_size: int = 10_000, predicates: Sequence[str] | None = None) -> DataFrame:
    """Run one collection query against a monitored server over JDBC.

    ``predicates`` splits the read into parallel partitions (for example one
    per schema or id range), each a separate connection.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if predicates:
        return spark.read.jdbc(url, f"({query}) q", predicates=list(predicates), properties=props)
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in props.items():
        reader = reader.option(key, value)
    return reader.load()


def bind_positional(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rename result columns to the table's columns by position; counts must agree."""
    if len(df.columns) != len(columns):
        raise ValueError(f"query returns {len(df.columns)} columns, table expects {len(columns)}")
    return df.toDF(*columns)


def reject_binary(df: DataFrame) -> None:
    """Binary columns are not collected."""
    for field in df.schema.fields:
        if isinstance(field.dataType, T.BinaryType):
            raise TypeError(f"column {field.name} is binary; binary columns are not collected")


def with_types(df: DataFrame, schema: T.StructType, unreadable: str) -> DataFrame:
    """Cast every column to the table's type; ``unreadable`` marks rows with a value that doesn't fit and becomes NULL."""
    lost = F.lit(False)
    for field in schema.fields:
        if df.schema[field.name].dataType != field.dataType:
            lost = lost | (F.col(field.name).isNotNull() & F.col(field.name).try_cast(field.dataType).isNull())
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields], lost.alias(unreadable))


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim leading and trailing blanks of every text column."""
    return df.select(*[F.trim(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f.name) for f in df.schema.fields])


def null_policy(df: DataFrame, mode: str) -> DataFrame:
    """Append keeps empty text apart from NULL; upsert turns empty text into NULL."""
    if mode == "append":
        return df
    if mode != "upsert":
        raise ValueError("mode is 'append' or 'upsert'")
    return df.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType)
                       else F.col(f.name) for f in df.schema.fields])


def stamp_collect_time(df: DataFrame, collect_time: dt.datetime, target_id: str | None = None) -> DataFrame:
    """One collection time (and optionally the target) for every row of the batch."""
    out = df.withColumn("collect_time", F.lit(collect_time).cast("timestamp"))
    if target_id is not None:
        out = out.withColumn("target_id", F.lit(target_id))
    return out
