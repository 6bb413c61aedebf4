"""Streams over files arriving in pieces, with a stop and restart in between.

Input files are cut from the smallest sample; one piece holds rows that
arrive after later rows of the same keys.  The drained sink must equal the
batch job over all rows, and a restart without new files must add nothing.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from dbpulse.plans import ingest
from dbpulse.plans.trends import workload_minutes
from dbpulse.streaming import jobs as stream
from dbpulse.streaming import state


def _pieces(spark, src, raw, time_col="collect_time"):
    """Write raw rows as three pieces: early rows, later rows, then a late piece of early rows."""
    cut = raw.agg(F.percentile_approx(F.unix_micros(time_col), 0.5)).collect()[0][0]
    early = raw.where(F.unix_micros(time_col) < cut)
    late = early.where(F.abs(F.hash(*raw.columns)) % 5 == 0)
    return [(f"{src}/a", early.subtract(late)), (f"{src}/b", raw.where(F.unix_micros(time_col) >= cut)),
            (f"{src}/c", late)]


def _source(spark, src, schema):
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_status_ingest_stream_restart_emits_each_row_once(spark, data_root, tmp_path):
    raw = spark.read.parquet(f"{data_root}/sf0.001/status_counters.parquet")
    src, sink, ckpt = (str(tmp_path / n) for n in ("src", "sink", "ckpt"))
    pieces = _pieces(spark, src, raw)
    pieces[0][1].write.parquet(pieces[0][0])
    stream.status_ingest(spark, _source(spark, src, raw.schema), sink, ckpt).awaitTermination()
    for path, df in pieces[1:]:
        df.write.parquet(path)
    # A re-delivered piece: the same rows arrive again.
    pieces[0][1].write.parquet(f"{src}/a-again")
    stream.status_ingest(spark, _source(spark, src, raw.schema), sink, ckpt).awaitTermination()
    got = stream.drop_partition_column(spark.read.parquet(sink))
    expect = ingest.global_status(raw)
    assert got.count() == expect.count()
    assert _rows(got.select(*expect.columns)) == _rows(expect)


def test_slow_log_and_text_streams_match_batch(spark, data_root, tmp_path):
    raw = spark.read.parquet(f"{data_root}/sf0.001/slow_log.parquet")
    src, sink, ckpt = (str(tmp_path / n) for n in ("src", "sink", "ckpt"))
    for path, df in _pieces(spark, src, raw):
        df.write.parquet(path)
    stream.slow_log_dedup(spark, _source(spark, src, raw.schema), sink, ckpt).awaitTermination()
    got = stream.drop_partition_column(spark.read.parquet(sink))
    expect = ingest.slow_log_events(raw)
    assert got.count() == expect.count()

    texts = spark.read.parquet(f"{data_root}/sf0.001/digest_texts.parquet")
    tsrc, tsink, tckpt = (str(tmp_path / n) for n in ("tsrc", "tsink", "tckpt"))
    for path, df in _pieces(spark, tsrc, texts):
        df.write.parquet(path)
    src_df = _source(spark, tsrc, texts.schema)
    stream.sql_text_upsert(spark, src_df.withWatermark("collect_time", "1 hour"), tsink, tckpt).awaitTermination()
    from dbpulse.plans.dimension import sql_text_dimension
    assert _rows(stream.sql_text_result(spark, tsink)) == _rows(sql_text_dimension(texts))


def test_workload_minute_stream_across_restart(spark, data_root, tmp_path):
    raw = spark.read.parquet(f"{data_root}/sf0.01/status_counters.parquet")
    src, sink, ckpt = (str(tmp_path / n) for n in ("src", "sink", "ckpt"))
    cut = raw.agg(F.percentile_approx(F.unix_micros("collect_time"), 0.5)).collect()[0][0]
    emitted = []
    for piece, rows in (("a", raw.where(F.unix_micros("collect_time") < cut)), ("b", raw.where(F.unix_micros("collect_time") >= cut)), ("c", raw.limit(100))):
        rows.write.parquet(f"{src}/{piece}")
        stream.workload_minute(spark, _source(spark, src, raw.schema), sink, ckpt).awaitTermination()
        emitted.append(spark.read.parquet(f"{sink}/writer=*/batch=*").count())
    # The last piece repeats old rows: no minute comes out again.
    assert 0 < emitted[0] < emitted[1] == emitted[2]
    expect = workload_minutes(raw, None)
    assert _rows(stream.workload_minute_result(spark, sink).select(*expect.columns)) == _rows(expect)


def test_alert_episodes_do_not_depend_on_the_order_of_arrival(spark, tmp_path):
    rng = random.Random(8)
    start, rows = dt.datetime(2026, 1, 1), []
    for second in range(0, 3000, 5):
        if rng.random() < 0.9:  # some snapshots are missing, so runs break there
            when = start + dt.timedelta(seconds=second, microseconds=rng.choice([0, 0, 400]))
            rows.append(("t", when, rng.choice(["Threads_running", "THREADS_RUNNING"]), str(rng.choice([5, 31, 31, 40, 55]))))
            if rng.random() < 0.5:
                rows.append(("t", when, "Innodb_row_lock_current_waits", rng.choice(["0", "12", "1.5", None, "x"])))
    schema = "target_id string, collect_time timestamp, variable_name string, variable_value string"
    whole, pieces = str(tmp_path / "whole"), str(tmp_path / "pieces")
    spark.createDataFrame(rows, schema).write.parquet(f"{whole}/a")
    source = _source(spark, whole, spark.createDataFrame([], schema).schema)
    stream.alert_episodes(spark, source, f"{whole}-sink", f"{whole}-ckpt").awaitTermination()
    expect = _rows(stream.alert_episodes_result(spark, f"{whole}-sink"))
    rng.shuffle(rows)
    for n in range(4):  # every piece holds rows from all over the time, and some of the piece before
        spark.createDataFrame(rows[max(0, n * len(rows) // 4 - 20):(n + 1) * len(rows) // 4], schema).write.parquet(f"{pieces}/{n}")
        stream.alert_episodes(spark, _source(spark, pieces, source.schema), f"{pieces}-sink", f"{pieces}-ckpt").awaitTermination()
    assert len(expect) > 20 and _rows(stream.alert_episodes_result(spark, f"{pieces}-sink")) == expect


def test_settled_alert_episodes_go_on_and_their_state_stays_small(spark):
    class Held:
        exists, value = False, None

        def update(self, value):
            self.exists, self.value = True, value

        @property
        def get(self):
            return self.value

    held, known = Held(), {}
    step = state.episode_step(gap_sec=15, lateness_sec=60)
    for n in range(200):  # one snapshot every 10 seconds: 150 alerts, then normal ones
        frame = pd.DataFrame([(n * 10_000_000, Decimal(35 if n < 150 else 1), None)], dtype=object)
        known.update({row[0]: row[1:] for row in step(state.Series(held), [frame], held)})
    assert known == {0: (1490_000_000, 150, "WARNING", "35", None)} and len(held.get[0]) < 1000


def test_status_lists_are_shuffled_as_they_came(spark, tmp_path, monkeypatch):
    when, moved = dt.datetime(2026, 1, 1), []
    group = stream.grouped_for_write
    monkeypatch.setattr(stream, "grouped_for_write", lambda rows, columns: moved.append(set(rows.columns)) or group(rows, columns))
    src, sink, ckpt = (str(tmp_path / n) for n in ("src", "sink", "ckpt"))
    rows = [("t", when, "QUERIES", "7"), ("t", when, "QUERIES", "7"), ("t", when, "QUERIES", "x"), ("t", when, "Uptime", "5"), ("t", when, None, "5"),
            ("t", when, "Com_select", None), (None, when, "Queries", "1.5")]
    later = [("t", when, "QUERIES", "8"), ("t", when, "Bytes_sent", "9")]  # the first has its key landed already
    schema = "target_id string, collect_time timestamp, variable_name string, variable_value string"
    for name, wave in (("a", rows), ("b", later)):
        frame = spark.createDataFrame(wave, schema)
        frame.write.parquet(f"{src}/{name}")
        stream.status_ingest(spark, _source(spark, src, frame.schema), sink, ckpt).awaitTermination()
    got = stream.landed_rows(spark, sink).selectExpr(
        "target_id", "variable_name", "variable_value", "cast(variable_value_num as double)", "is_numeric_yn", "variable_category")
    assert _rows(got) == sorted([("t", "QUERIES", "7", 7.0, "Y", "SQL"), ("t", "QUERIES", "x", None, "N", "SQL"), ("t", "Com_select", None, None, "N", "SQL"),
                                 (None, "Queries", "1.5", 1.5, "Y", "SQL"), ("t", "Bytes_sent", "9", 9.0, "Y", "NETWORK")], key=str)
    assert moved == [{"target_id", "collect_time", "collect_date", "variable_name", "variable_value"}] * 2
