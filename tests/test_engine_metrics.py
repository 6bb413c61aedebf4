"""Engine metric card on built metric rows."""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc
T = dt.datetime(2026, 7, 1, 9, 0, tzinfo=UTC)


def test_engine_metrics_card(spark):
    from pyspark.sql import functions as F

    from dbpulse.plans.now import innodb_metrics_now

    m = lambda s: T + dt.timedelta(seconds=s)
    rows = [("t1", m(0), "old", "buffer", 1, 1, "counter"), ("t1", m(10), "b_pages", "buffer", 5, 5, "value"),
            ("t1", m(10), "a_lock", "lock", 2, 2, "status_counter"), ("t1", m(10), "x", "dml", 3, 3, "counter"),
            ("t2", m(5), "log_w", "log", 7, 7, "counter")]
    df = spark.createDataFrame(rows, "target_id string, collect_time timestamp, metric_name string, subsystem string, "
                                     "metric_count long, count_reset long, metric_type string")
    out = [(r.target_id, r.metric_name, r.metric_category, r.is_counter_yn, r.data_age_sec)
           for r in innodb_metrics_now(df, F.lit(m(12))).collect()]
    assert out == [("t1", "b_pages", "BUFFER", "N", 2), ("t1", "a_lock", "LOCK", "Y", 2), ("t2", "log_w", "LOG", "Y", 7)]
