"""Writers for landed tables: partitioned appends, bulk-load text.

* ``append_partitioned`` lands metric rows partitioned by target and
  collect date, so later jobs prune partitions by date and spread by target.
* ``copy_text_lines`` renders rows as tab-separated bulk-load text (``\\N`` for
  NULL, backslash escapes), built from column expressions; only doubles use
  a vectorized helper to print the shortest round-tripping text.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dbpulse.session import ship_package

NULL_MARK = "\\N"


def append_partitioned(df: DataFrame, path: str, time_col: str = "collect_time",
                       partition_cols: tuple[str, ...] = ("target_id", "collect_date"),
                       shape: Callable[[DataFrame, Callable[[DataFrame], DataFrame]], DataFrame] | None = None) -> None:
    """Append rows to a Parquet table partitioned by target and collect date.

    ``shape(df, arrange)`` makes the landed rows, if ``df`` is raw.  It has
    ``arrange`` group rows for their files before it derives columns.
    """
    def dated(rows: DataFrame) -> DataFrame:
        return rows.withColumn("collect_date", F.to_date(F.col(time_col))) if "collect_date" in partition_cols else rows

    def arrange(rows: DataFrame) -> DataFrame:
        return grouped_for_write(dated(rows), partition_cols)

    out = dated(shape(df, arrange)) if shape else arrange(df)
    out.write.mode("append").partitionBy(*partition_cols).parquet(path)


def replace_days(df: DataFrame, path: str, time_col: str) -> None:
    """Write whole days to a table partitioned by day: a day that is there already is replaced, others stay."""
    dated = df.withColumn("collect_date", F.to_date(F.col(time_col)))
    (grouped_for_write(dated, ["collect_date"]).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("collect_date").parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of a table written by ``append_partitioned``, under the columns and types they had."""
    fields = [f for f in schema.fields if f.name != "collect_date"]
    return spark.read.schema(T.StructType([*fields, T.StructField("collect_date", T.DateType())])).parquet(path).select(*[f.name for f in fields])


def grouped_for_write(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rows of one output partition together, so each gets few files; large partitions stay spread over tasks."""
    return df.hint("rebalance", *[F.col(c) for c in partition_cols])


def _shortest_repr(values: pd.Series) -> pd.Series:
    def one(v):
        if v is None or (isinstance(v, float) and math.isnan(v)):
            return None if v is None else "NaN"
        if math.isinf(v):
            return "Infinity" if v > 0 else "-Infinity"
        return repr(float(v))
    return values.map(one)


shortest_double_text = F.pandas_udf(_shortest_repr, T.StringType())


def _escape(text: Column) -> Column:
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit("\t"), F.lit("\\t"))
    out = F.replace(out, F.lit("\n"), F.lit("\\n"))
    return F.replace(out, F.lit("\r"), F.lit("\\r"))


def field_text(df: DataFrame, name: str) -> Column:
    """One field rendered for bulk-load text."""
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = shortest_double_text(col.cast("double"))
    elif isinstance(dtype, T.StringType):
        text = _escape(col)
    elif isinstance(dtype, T.BooleanType):
        text = F.when(col, F.lit("t")).otherwise(F.lit("f"))
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(NULL_MARK))


def copy_text_lines(df: DataFrame) -> DataFrame:
    """Rows as tab-separated bulk-load lines, fields in column order."""
    ship_package(df.sparkSession)
    return df.select(F.concat_ws("\t", *[field_text(df, c) for c in df.columns]).alias("line"))


def write_copy_text(df: DataFrame, path: str) -> None:
    """Write bulk-load text files (one line per row) to a folder."""
    copy_text_lines(df).write.mode("overwrite").text(path)
