"""Rows that arrive late or look odd are neither lost nor altered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dbpulse.functions.columns import is_numeric_text
from dbpulse.operators.snapshots import anchored_lookback, latest_snapshot
from dbpulse.plans import ingest
from dbpulse.sources.sinks import append_partitioned
from dbpulse.streaming import jobs as stream

NOON = dt.datetime(2024, 5, 1, 12, 0)


def _deliver(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}")


def test_new_checkpoint_on_an_existing_text_table_loses_no_batch(spark, tmp_path):
    schema = ("target_id string, collect_time timestamp, schema_name string, digest string, digest_text string, "
              "first_seen timestamp, last_seen timestamp")
    for n in range(3):
        source = str(tmp_path / f"source{n}")
        _deliver(spark, source, "a", [("0012", NOON, "s", f"d{n}", "select 1", NOON, NOON)], schema)
        stream.sql_text_upsert(spark, spark.readStream.schema(schema).parquet(f"{source}/*"), str(tmp_path / "sink"),
                               str(tmp_path / f"checkpoint{n}")).awaitTermination()
    assert {r.digest for r in stream.sql_text_result(spark, str(tmp_path / "sink")).collect()} == {"d0", "d1", "d2"}


def test_earlier_slow_log_copy_replaces_a_later_one(spark, tmp_path):
    schema = spark.createDataFrame([], "target_id string, collect_time timestamp, start_time timestamp, user_host string, "
                                       "query_time double, lock_time double, rows_sent long, rows_examined long, "
                                       "db_name string, sql_text string").schema
    source, sink, checkpoint = (str(tmp_path / n) for n in ("source", "sink", "checkpoint"))
    for minute in (2, 1, 3):
        _deliver(spark, source, f"m{minute}", [("0012", NOON + dt.timedelta(minutes=minute), NOON, "u", 1.0, 0.0, 1, 1, "d",
                                                "select 1")], schema)
        stream.slow_log_dedup(spark, spark.readStream.schema(schema).parquet(f"{source}/*"), sink, checkpoint).awaitTermination()
    rows = stream.landed_rows(spark, sink).collect()
    assert [(r.target_id, r.collect_time) for r in rows] == [("0012", NOON + dt.timedelta(minutes=1))]


def test_number_text_with_a_newline_is_no_number(spark):
    texts = spark.createDataFrame([("123",), ("123\n",)], "v string")
    assert [r[0] for r in texts.select(is_numeric_text("v")).collect()] == [True, False]


def test_blank_schema_is_unknown_and_missing_schema_is_global(spark):
    rows = spark.createDataFrame([("t", NOON, s, "d", "x", NOON, NOON) for s in ("  ", "", None)],
                                 "target_id string, collect_time timestamp, schema_name string, digest string, "
                                 "digest_text string, first_seen timestamp, last_seen timestamp")
    assert [r.schema_name for r in ingest.sql_text_rows(rows).collect()] == [None, "(global)", "(global)"]


def test_landed_partitions_get_few_files_and_lookbacks_prune_days(spark, tmp_path):
    path = str(tmp_path / "metric")
    hours = spark.range(15 * 24).select(F.lit("0012").alias("target_id"),
                                        (F.lit(NOON) + F.make_dt_interval(hours="id")).alias("collect_time"))
    append_partitioned(hours.repartition(16), path)
    assert len(spark.read.parquet(path).inputFiles()) == 16  # days touched
    table = stream.landed_rows(spark, path)
    for recent in (anchored_lookback(table, 3600), latest_snapshot(table)):
        assert recent.count() in (1, 2)
        plan = recent._jdf.queryExecution().executedPlan().toString()
        assert "collect_date" in plan.split("PartitionFilters", 1)[1].split("]", 1)[0]
