"""Collection helpers on small built rows, and whole collections with runs that fail."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dbpulse.plans import collection, ingest
from dbpulse.sources import sinks
from dbpulse.sources.collect import bind_positional, null_policy, reject_binary, stamp_collect_time, trim_strings, with_types
from dbpulse.sources.sinks import read_partitioned

UTC = dt.timezone.utc


def test_bind_positional_checks_count(spark):
    df = spark.createDataFrame([(1, "a")], "c1 long, c2 string")
    assert bind_positional(df, ["id", "name"]).columns == ["id", "name"]
    with pytest.raises(ValueError):
        bind_positional(df, ["id"])


def test_types_are_cast_and_lost_values_marked(spark):
    df = spark.createDataFrame([("12", "x"), ("18446744073709551615", "2026-01-01 00:00:00"), (None, None)], "a string, b string")
    schema = T.StructType([T.StructField("a", T.DecimalType(20, 0)), T.StructField("b", T.TimestampType())])
    rows = with_types(df, schema, "lost").collect()
    assert [r.a and int(r.a) for r in rows] == [12, 18446744073709551615, None]
    assert rows[0].b is None and rows[1].b == dt.datetime(2026, 1, 1) and [r.lost for r in rows] == [True, False, False]
    with pytest.raises(TypeError):
        reject_binary(spark.createDataFrame([(bytearray(b"x"),)], "a binary"))


def test_trim_and_null_policy(spark):
    df = spark.createDataFrame([("  a ", 1), ("   ", 2), (None, 3)], "s string, n long")
    trimmed = trim_strings(df)
    assert [r.s for r in null_policy(trimmed, "append").collect()] == ["a", "", None]
    assert [r.s for r in null_policy(trimmed, "upsert").collect()] == ["a", None, None]


def test_one_time_for_the_whole_batch(spark):
    when = dt.datetime(2026, 2, 3, 4, 5, 6, tzinfo=UTC)
    df = stamp_collect_time(spark.createDataFrame([(1,), (2,)], "x long"), when, "tg-1")
    assert {(r.collect_time, r.target_id) for r in df.collect()} == {(dt.datetime(2026, 2, 3, 4, 5, 6), "tg-1")}


def test_every_run_lands_what_its_module_lands(spark, data_root, tmp_path):
    def source(name):
        return spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")

    got = {tuple(r)[:3]: (r.status, r.rows_collected) for r in collection.collected_runs(spark, source, str(tmp_path)).collect()}
    settings = source("setting_snapshots").where("scope = 'variable' and lower(name) = 'performance_schema'").select("target_id", "collect_time", "value").collect()
    expected = {}
    for module in collection.MODULES:
        rows = source(module.source).where(module.where)
        landed = {(r.target_id, r.collect_time): r["count"] for r in module.rows(rows).groupBy("target_id", "collect_time").count().collect()}
        for target, when in rows.select("target_id", "collect_time").distinct().collect():
            known = [(s.collect_time, s.value) for s in settings if s.target_id == target and s.collect_time <= when]
            skip = module.name not in ("GLOBAL_STATUS", "BUFFER_POOL") and known and (max(known)[1] or "").upper() not in ("ON", "1")
            expected[target, module.name, when] = ("SKIP", None) if skip else ("OK", landed.get((target, when), 0))
    assert got == expected and {s for s, _ in got.values()} == {"OK", "SKIP"}


def test_failed_runs_land_nothing_and_leave_the_others_alone(spark, tmp_path):
    when = [dt.datetime(2026, 1, 1, 0, 0, s) for s in range(3)]
    sources = {
        # A made-up fault: one value of the second snapshot is no number.
        "file_io": spark.createDataFrame([("t", w, " wait/io/file/x " if i == 0 else "wait/io/file/x", "oops" if i == 1 else "5", *[1] * 9) for i, w in enumerate(when)],
                                         "a string, b timestamp, event_name string, n string, " + ", ".join(f"c{i} long" for i in range(9))),
        "status_counters": spark.createDataFrame([("t", w, "Queries", " 7 ") for w in when], "target_id string, collect_time timestamp, variable_name string, variable_value string"),
        "digest_stats": spark.createDataFrame([("t", when[0], 1)], "target_id string, collect_time timestamp, too_few long"),
        "buffer_pools": spark.createDataFrame([("t", when[0], bytearray(b"x"))], "target_id string, collect_time timestamp, pool_id binary"),
    }
    sources["file_io"] = sources["file_io"].withColumnsRenamed({"a": "target_id", "b": "collect_time"})

    def source(name):
        return sources[name] if name in sources else spark.table(name)

    def broken(rows):
        return rows.withColumn("broken", F.raise_error(F.lit("made-up fault")))

    modules = tuple(m for m in collection.MODULES if m.source in sources)
    modules += (collection.Module("BROKEN", "status_counters", modules[0].columns, broken), collection.Module("LOST", "nowhere", "a int", broken))
    capability = ingest.target_capability(spark.createDataFrame([], "target_id string, collect_time timestamp, scope string, name string, value string"))
    got = {(r.module_name, r.collect_time): (r.status, r.rows_collected) for r in collection.collect(source, capability, str(tmp_path), modules).collect()}
    assert got == {("GLOBAL_STATUS", w): ("OK", 1) for w in when} | {("BROKEN", w): ("FAIL", None) for w in when} | {
        ("FILE_IO", when[0]): ("OK", 0), ("FILE_IO", when[1]): ("FAIL", None), ("FILE_IO", when[2]): ("OK", 1),
        ("SQL_DIGEST", when[0]): ("FAIL", None), ("BUFFER_POOL", when[0]): ("FAIL", None)}
    landed = read_partitioned(spark, f"{tmp_path}/global_status", T.StructType.fromDDL("target_id string, variable_value string")).collect()
    assert [r.variable_value for r in landed] == ["7"] * 3
    health = read_partitioned(spark, f"{tmp_path}/collector_health", T.StructType.fromDDL(collection.HEALTH))
    assert health.count() == len(got) and health.where("message is not null").count() == 6


def test_held_back_runs_are_left_out_by_spells(spark):
    start = dt.datetime(2026, 1, 1, 0, 59, 57)
    states = "SSSSSGSUGGUS"  # skipped, unreadable, good; the hour ends after the third
    runs = [(target, start + dt.timedelta(seconds=i), state == "S", state == "U") for target in ("a", None) for i, state in enumerate(states)]
    runs += [("a", None, True, False), ("b", start, False, False)]
    runs = spark.createDataFrame(runs, "target_id string, collect_time timestamp, skipped boolean, unreadable boolean")
    rows = runs.select("target_id", "collect_time").crossJoin(spark.range(2))
    expected = rows.join(runs.where("skipped or unreadable"), ["target_id", "collect_time"], "left_anti")
    spells = collection.held_back(runs)
    assert sorted(map(str, collection.without_spells(rows, spells).collect())) == sorted(map(str, expected.collect()))
    assert spells.where("target_id = 'a' and since is not null").count() == 4


def test_collected_rows_are_shuffled_before_columns_are_derived(spark, data_root, tmp_path, monkeypatch):
    moved, group = [], sinks.grouped_for_write
    monkeypatch.setattr(sinks, "grouped_for_write", lambda rows, columns: moved.append(set(rows.columns)) or group(rows, columns))
    collection.collected_runs(spark, lambda name: spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet"), str(tmp_path))
    derived = {"variable_value_num", "is_numeric_yn", "variable_category", "wait_class", "sql_text_hash", "file_category"}
    assert len(moved) == len(collection.MODULES) + 1 and not any(columns & derived for columns in moved)
