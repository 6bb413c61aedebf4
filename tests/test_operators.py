"""Operators against brute-force versions on small built rows (several days, NULL keys, gaps)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F
from dbpulse.operators.counters import counter_deltas, previous_rows
from dbpulse.operators.ranking import multi_metric_top_n

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 1, 22, 0, 0, tzinfo=UTC)


def _naive(ts):
    return ts.astimezone(UTC).replace(tzinfo=None) if ts is not None else None


def _series(seed=7, n=400):
    rnd = random.Random(seed)
    rows = []
    for key in ["a", "b", None]:
        t = BASE
        value = 0
        for _ in range(n):
            t = t + dt.timedelta(seconds=rnd.choice([5, 5, 5, 10, 90, 3600 * 7]))
            value = 0 if rnd.random() < 0.03 else value + rnd.randint(0, 50)
            rows.append((key, t, None if rnd.random() < 0.05 else value))
    rnd.shuffle(rows)
    return rows


def test_previous_rows_day_split_equals_whole_history(spark):
    rows = _series()
    df = spark.createDataFrame(rows, "k string, t timestamp, v long")
    got = {(r.k, r.t, r.prev_t, r.prev_v) for r in previous_rows(df, ["k"], "t", ["v"]).collect()}
    expect = set()
    for key in ["a", "b", None]:
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: r[1])
        prev = None
        for r in mine:
            expect.add((key, _naive(r[1]), _naive(prev[1]) if prev else None, prev[2] if prev else None))
            prev = r
    assert got == expect
    plain = {(r.k, r.t, r.prev_t, r.prev_v)
             for r in previous_rows(df, ["k"], "t", ["v"], split_by_day=False).collect()}
    assert plain == expect


def test_counter_deltas_clamp_resets_and_guard_gaps(spark):
    rows = [("x", BASE, Decimal(100)), ("x", BASE + dt.timedelta(seconds=5), Decimal(130)),
            ("x", BASE + dt.timedelta(seconds=10), Decimal(20)),
            ("x", BASE + dt.timedelta(seconds=15), None),
            ("x", BASE + dt.timedelta(seconds=20), Decimal(50)),
            ("x", BASE + dt.timedelta(seconds=60), Decimal(80))]
    df = spark.createDataFrame(rows, "k string, t timestamp, c decimal(20,0)")
    out = counter_deltas(df, ["k"], "t", ["c"], max_gap_sec=15).orderBy("t").collect()
    assert [(r.elapsed_sec, r.d_c) for r in out] == [(5.0, 30), (5.0, 0), (5.0, 0), (5.0, 0)]


def test_multi_metric_top_n_keeps_any_rank(spark):
    rows = [("s", i, 10 - i, i % 3) for i in range(10)]
    df = spark.createDataFrame(rows, "g string, a long, b long, c long")
    out = multi_metric_top_n(df, ["g"], {"ra": [F.col("a").desc()], "rb": [F.col("b").desc()]}, 2)
    assert sorted(r.a for r in out.collect()) == [0, 1, 8, 9]
