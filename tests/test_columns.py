"""Column helpers on small hand-made rows, including odd values."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

from pyspark.sql import functions as F

from dbpulse.functions.columns import (
    data_age_seconds,
    five_sec_bucket,
    numeric_or_null,
    ratio,
    risk_ladder,
    risk_reason,
    round_dec,
    sha256_text,
    trim_blank,
    whole_seconds_between,
)

UTC = dt.timezone.utc


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.675,), (-2.5,), (0.125,), (1.005,), (None,)], "x double")
    got = [r[0] for r in df.select(round_dec("x", 2)).collect()]
    assert got == [Decimal("2.680000"), Decimal("-2.500000"), Decimal("0.130000"), Decimal("1.010000"), None]
    assert df.select(round_dec("x", 0)).collect()[1][0] == Decimal("-3.000000")


def test_ratio_never_divides_by_zero(spark):
    df = spark.createDataFrame([(1, 0), (1, None), (3, 2), (None, 2)], "a long, b long")
    assert [r[0] for r in df.select(ratio("a", "b")).collect()] == [None, None, 1.5, None]


def test_numeric_detection_and_parse(spark):
    values = ["18446744073709551615", " 12", "1e5", "-3.50", "ON", "", None, "12.", "-0"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(numeric_or_null("v")).collect()]
    assert got == [Decimal("18446744073709551615.000000"), None, None, Decimal("-3.500000"), None, None, None,
                   None, Decimal("0E-6")]


def test_sha256_of_null_is_sha256_of_empty(spark):
    df = spark.createDataFrame([(None,), ("select 1",), ("é",)], "t string")
    got = [r[0] for r in df.select(sha256_text("t")).collect()]
    assert got == [hashlib.sha256(b"").hexdigest(), hashlib.sha256(b"select 1").hexdigest(),
                   hashlib.sha256("é".encode()).hexdigest()]


def test_trim_blank_strips_whitespace_and_empties(spark):
    # Made-up statement texts for the test.
    df = spark.createDataFrame([(" \t select 1 \r\n",), ("\t\t",), ("",), (None,), ("a b",)], "t string")
    assert [r[0] for r in df.select(trim_blank("t")).collect()] == ["select 1", None, None, None, "a b"]


def test_five_second_bucket_rounds_seconds(spark):
    rows = [(dt.datetime(2026, 1, 1, 10, 0, 59, 600000, tzinfo=UTC),),
            (dt.datetime(2026, 1, 1, 10, 0, 4, 499999, tzinfo=UTC),),
            (dt.datetime(2026, 1, 1, 10, 0, 4, 500000, tzinfo=UTC),),
            (dt.datetime(2026, 1, 1, 10, 0, 12, 0, tzinfo=UTC),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    got = [r[0] for r in df.select(five_sec_bucket("ts")).collect()]
    assert got == [dt.datetime(2026, 1, 1, 10, 1, 0), dt.datetime(2026, 1, 1, 10, 0, 0),
                   dt.datetime(2026, 1, 1, 10, 0, 5), dt.datetime(2026, 1, 1, 10, 0, 10)]


def test_seconds_truncate_and_round(spark):
    a = dt.datetime(2026, 1, 1, 10, 0, 10, 700000, tzinfo=UTC)
    b = dt.datetime(2026, 1, 1, 10, 0, 0, 0, tzinfo=UTC)
    df = spark.createDataFrame([(a, b), (b, a)], "x timestamp, y timestamp")
    assert [r[0] for r in df.select(whole_seconds_between("x", "y")).collect()] == [10, -10]
    assert [r[0] for r in df.select(data_age_seconds("y", "x")).collect()] == [11, -11]


def test_ladder_and_reasons(spark):
    df = spark.createDataFrame([(400, None), (70, 5), (None, None)], "t long, w long")
    t, w = F.col("t"), F.col("w")
    level = risk_ladder([(t >= 300, "CRITICAL"), (w >= 1, "WARNING")])
    reason = risk_reason([(t >= 300, "LONG"), (w >= 1, "WAIT")])
    got = [tuple(r) for r in df.select(level, reason).collect()]
    assert got == [("CRITICAL", "LONG"), ("WARNING", "WAIT"), ("NORMAL", None)]
