"""Folding batches through the per-batch upserts equals the set-based whole-history jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dbpulse.operators.upsert import upsert_ignore, upsert_update
from dbpulse.plans.dimension import SQL_TEXT_COLUMNS, SQL_TEXT_DECLARED_UPDATES, SQL_TEXT_KEYS, sql_text_dimension
from dbpulse.plans.ingest import slow_log_entries, slow_log_events, sql_text_rows
from dbpulse.streaming.jobs import log_changes, newest_changes

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 5, 1, 12, 0, tzinfo=UTC)
SCHEMA = ("target_id string, collect_time timestamp, schema_name string, digest string, digest_text string, "
          "first_seen timestamp, last_seen timestamp")


def _texts(spark):
    m = lambda k: T0 + dt.timedelta(minutes=k)
    # Made-up statement-text batches: repeats inside one batch, blank and NULL schema, padded text.
    rows = [
        ("t1", m(0), "app", "d1", "  select 1", m(-5), m(-1)),
        ("t1", m(0), "app", "d1", "SELECT 2 ", m(-6), m(-2)),
        ("t1", m(0), None, "d2", "\tinsert into x", m(-3), m(-1)),
        ("t1", m(1), "app", "d1", "update y", m(-4), m(1)),
        ("t1", m(1), "", "d2", "", m(-9), m(0)),
        ("t2", m(1), "app", "d1", None, m(-2), m(0)),
        ("t1", m(2), "app", "d3", "call p()", m(1), m(2)),
        ("t1", m(2), "app", None, "select 3", m(1), m(2)),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def _fold(spark, texts, update_cols):
    rows = sql_text_rows(texts)
    batches = sorted(r[0] for r in rows.select("collect_time").distinct().collect())
    dim = spark.createDataFrame([], sql_text_dimension(texts).schema)
    for b in batches:
        batch = rows.where(F.col("collect_time") == F.lit(b)).drop("collect_time")
        dim = upsert_update(dim, batch, SQL_TEXT_KEYS, "last_seen", update_cols=update_cols)
    return dim


def _set(df):
    return {tuple(r) for r in df.select(*SQL_TEXT_COLUMNS).collect()}


def test_effective_upsert_fold_equals_set_based(spark):
    texts = _texts(spark)
    assert _set(_fold(spark, texts, None)) == _set(sql_text_dimension(texts))


def test_declared_upsert_fold_keeps_first_seen(spark):
    texts = _texts(spark)
    folded = _fold(spark, texts, SQL_TEXT_DECLARED_UPDATES)
    assert _set(folded) == _set(sql_text_dimension(texts, keep_first_seen=True))
    first = {r.digest: r.first_seen for r in folded.where("target_id = 't1' and schema_name = 'app'").collect()}
    assert first["d1"] == dt.datetime(2026, 5, 1, 11, 55)


def test_reapplying_last_batch_changes_nothing(spark):
    texts = _texts(spark)
    rows = sql_text_rows(texts)
    final = sql_text_dimension(texts)
    last = rows.where(F.col("collect_time") == F.lit(T0 + dt.timedelta(minutes=2))).drop("collect_time")
    assert _set(upsert_update(final, last, SQL_TEXT_KEYS, "last_seen")) == _set(final)


def test_insert_if_absent_fold_equals_first_batch_wins(spark):
    m = lambda k: T0 + dt.timedelta(minutes=k)
    # Made-up slow-log re-reads: each entry appears in two consecutive batches.
    rows = [("t1", m(0), m(-1), "u@h", 1.5, 0.001, 1, 10, "db", "select sleep(1)"),
            ("t1", m(1), m(-1), "u@h", 1.5, 0.001, 1, 10, "db", "select sleep(1)"),
            ("t1", m(1), m(0), "u@h", 2.25, 0.0, 1, 10, " db ", "select 'a\tb'"),
            ("t1", m(2), m(0), "u@h", 2.25, 0.0, 1, 10, " db ", "select 'a\tb'")]
    raw = spark.createDataFrame(rows, "target_id string, collect_time timestamp, start_time timestamp, "
                                      "user_host string, query_time double, lock_time double, rows_sent long, "
                                      "rows_examined long, db_name string, sql_text string")
    entries = slow_log_entries(raw)
    keys = ["target_id", "start_time", "sql_hash"]
    table = spark.createDataFrame([], entries.schema)
    for b in [m(0), m(1), m(2)]:
        table = upsert_ignore(table, entries.where(F.col("collect_time") == F.lit(b)), keys, "collect_time")
    assert {tuple(r) for r in table.collect()} == {tuple(r) for r in slow_log_events(raw).collect()}
    assert table.count() == 2


def test_change_log_holds_a_repeated_batch_once(spark, tmp_path):
    log, schema = str(tmp_path / "log"), "k string, v long"
    for batch, rows in ((0, [("a", 1)]), (0, [("a", 1)]), (1, [("a", 2), ("b", 1)]), (1, [("a", 2), ("b", 1)])):
        log_changes(spark.createDataFrame(rows, schema), log, batch, "checkpoint")
    assert spark.read.parquet(f"{log}/writer=*/batch=*").count() == 3
    assert sorted(tuple(r) for r in newest_changes(spark, log, ["k"]).collect()) == [("a", 2), ("b", 1)]
