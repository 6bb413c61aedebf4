"""Views over tables that are partitioned by day read only the days they need."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dbpulse import jobs
from dbpulse.sources.sinks import append_partitioned

TABLES = ["status_counters", "digest_stats", "digest_texts", "session_snapshots", "lock_waits", "object_wait_stats", "file_io", "buffer_pools",
          "setting_snapshots", "collector_health"]


@pytest.fixture(scope="module")
def partitioned(spark, data_root, tmp_path_factory):
    """The smallest sample, each table partitioned, with the same rows once more 40 days earlier."""
    folder = tmp_path_factory.mktemp("partitioned")
    for name in TABLES:
        rows = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        earlier = rows.withColumn("collect_time", F.col("collect_time") - F.make_dt_interval(days=F.lit(40)))
        append_partitioned(rows.unionByName(earlier), f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", [
    "workload_now", "active_session_now", "processlist_now", "top_sql_now", "innodb_trx_now", "lock_tree_now", "buffer_pool_now", "index_io_now",
    "table_lock_now", "file_io_now", "variable_now", "workload_trend", "session_trend", "buffer_pool_trend", "sql_trend", "file_io_trend",
    "table_lock_trend"])
def test_view_prunes_days_and_stays_the_same(spark, data_root, partitioned, name):
    view = getattr(jobs, name)(spark, partitioned)
    whole, pruned = (sorted(map(str, rows.collect())) for rows in (getattr(jobs, name)(spark, f"{data_root}/sf0.001"), view))
    assert whole == pruned
    filters = view._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1:]
    assert any("array_contains" in part.split("], ")[0] and "collect_date" in part.split("], ")[0] for part in filters)
