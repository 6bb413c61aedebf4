"""Physical plans: no cartesian products, pruned scans, filters before the pivot's shuffle."""

from __future__ import annotations

import pytest

from dbpulse import jobs

BATCH = ["workload_now", "workload_trend", "top_sql_now", "index_io_now", "file_io_now", "session_trend",
         "os_resource_now", "module_health_now", "capability_gate", "slow_sql_now", "variable_drift",
         "digest_keyset_stats", "blocker_waiter_counts", "summary_kpi"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_cartesian_or_nested_loop_join(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_status_scan_reads_four_columns(spark, data_root):
    plan = _plan(jobs.workload_trend(spark, f"{data_root}/sf0.001"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "status_counters" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema: ")[1]
        assert schema.count(":") <= 4


def test_windows_are_keyed_by_target(spark, data_root):
    plan = _plan(jobs.digest_delta_history(spark, f"{data_root}/sf0.001"))
    assert "Exchange SinglePartition" not in plan
    windows = [line for line in plan.splitlines() if line.strip().startswith(("Window ", "+- Window ", ":- Window "))]
    assert windows
    assert all("target_id" in line for line in windows)
