"""Redo switches and running totals on built rows, wide statistics on the sample."""

from __future__ import annotations

import datetime as dt

import pytest

from dbpulse import jobs
from dbpulse.operators.counters import running_total
from dbpulse.oracle.history import redo_switches

NOON = dt.datetime(2026, 3, 1, 12, 0)


def test_running_total_over_days_equals_a_plain_sum(spark):
    rows = [(key, NOON + dt.timedelta(hours=7 * n), n) for key in ("a", None) for n in range(30) if n % 5]
    got = running_total(spark.createDataFrame(rows, "k string, t timestamp, v long").where("k = 'a'"), ["k"], "t", "v", "total").collect()
    assert {r.t: r.total for r in got} == {t: sum(v for k, u, v in rows if k == "a" and u <= t) for k, t, _ in rows if k == "a"}


def test_redo_switches_keep_their_numbers_after_a_restart(spark):
    # 100 bytes a log: 0, 250, a restart (counts nothing), then 120 more on the next day.
    redo = [(0, 1000), (10, 1250), (20, 30), (24 * 60, 150)]
    rows = [("t", NOON + dt.timedelta(minutes=m), "SYSSTAT", "redo size", v) for m, v in redo]
    table = spark.createDataFrame(rows + rows[:2], "target_id string, collect_time timestamp, source string, name string, value long")
    got = [(r.sequence, r.switch_time, r.interval_sec) for r in redo_switches(table, log_bytes=100).orderBy("sequence").collect()]
    third = NOON + dt.timedelta(minutes=20 + 1420 * 50 / 120)
    assert [(n, t) for n, t, _ in got] == [(1, NOON + dt.timedelta(minutes=4)), (2, NOON + dt.timedelta(minutes=8)), (3, pytest.approx(third, abs=dt.timedelta(milliseconds=1)))]
    assert got[0][2] is None and got[1][2] == 240.0 and got[2][2] == pytest.approx((third - got[1][1]).total_seconds(), abs=0.001)


def test_wide_statistics_have_a_row_per_snapshot(spark, data_root):
    folder = f"{data_root}/sf0.001"
    stats = spark.read.parquet(f"{folder}/oracle_system_stats.parquet")
    wide = jobs.oracle_stat_pivots(spark, folder)
    assert wide.count() == stats.select("target_id", "collect_time").distinct().count()
    commits = stats.where("name = 'user commits'").select("target_id", "collect_time", "value").distinct()
    assert wide.join(commits, ["target_id", "collect_time"]).where("user_commits_cum != value").isEmpty()
    assert not wide.where("wait_us_cum > 0 and total_time_cum > 0 and redo_size_cum > 0").isEmpty()
