"""Every level of the status ladders, on built rows (including states the sample data never reaches)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

UTC = dt.timezone.utc
NOW = dt.datetime(2026, 8, 1, 12, 0, 0, tzinfo=UTC)
HOST = ("target_id string, collect_time timestamp, host_name string, os_type string, kind string, "
        "cpu_usage_pct double, mem_used_pct double, swap_used_pct double, status string")
HEALTH = ("target_id string, collect_time timestamp, module_name string, status string, rows_collected long, "
          "elapsed_ms double, message string")


def _cpu(t, pct, age=5, status="OK"):
    return (t, NOW - dt.timedelta(seconds=age), "h", "linux", "cpu", float(pct), None, None, status)


def _mem(t, pct, swap, age=5, status="OK"):
    swap = None if swap is None else float(swap)
    return (t, NOW - dt.timedelta(seconds=age), "h", "linux", "memory", None, float(pct), swap, status)


def test_transaction_type_and_risk_ladder(spark):
    from dbpulse.plans.now import innodb_trx_now

    rows = [(1, "LOCK WAIT", 100, 70, "Query", 0, 0), (2, "RUNNING", 2000, None, "Query", 0, 0),
            (3, "RUNNING", 10, None, "Query", 20000, 0), (4, "RUNNING", 10, None, "Query", None, 15000),
            (5, "RUNNING", 400, None, "Sleep", 0, 0), (6, "LOCK WAIT", 10, 5, "Query", 0, 0),
            (7, "RUNNING", 10, None, "Query", None, None)]
    trx = spark.createDataFrame([("t1", NOW, *r) for r in rows],
                                "target_id string, collect_time timestamp, trx_id long, trx_state string, "
                                "trx_age_sec long, trx_wait_sec long, command string, trx_rows_locked long, "
                                "trx_rows_modified long")
    beat = spark.createDataFrame([("t1", NOW)], "target_id string, collect_time timestamp")
    out = {r.trx_id: (r.trx_type, r.risk_level, r.idle_in_trx_yn, r.risk_reason)
           for r in innodb_trx_now(trx, beat).collect()}
    assert out == {
        1: ("LOCK_WAIT", "CRITICAL", "N", "LOCK_WAIT"),
        2: ("LONG_TRX", "CRITICAL", "N", "LONG_TRX_5MIN"),
        3: ("HEAVY_LOCK", "WARNING", "N", "ROWS_LOCKED_HIGH"),
        4: ("HEAVY_MODIFY", "WARNING", "N", "ROWS_MODIFIED_HIGH"),
        5: ("NORMAL", "WARNING", "Y", "LONG_TRX_5MIN, IDLE_IN_TRX"),
        6: ("LOCK_WAIT", "WARNING", "N", "LOCK_WAIT"),
        7: ("NORMAL", "NORMAL", "N", None)}


def test_file_io_misc_latency_counts_only_for_logs(spark):
    from decimal import Decimal

    from dbpulse.plans.now import file_io_now

    t0, t1 = NOW - dt.timedelta(seconds=60), NOW
    D = lambda v: Decimal(v)
    cols = ("target_id string, collect_time timestamp, event_name string, file_category string, "
            "count_read_cum decimal(20,0), count_write_cum decimal(20,0), count_misc_cum decimal(20,0), "
            "sum_bytes_read_cum decimal(20,0), sum_bytes_write_cum decimal(20,0), sum_timer_read_ps_cum decimal(20,0), "
            "sum_timer_write_ps_cum decimal(20,0), sum_timer_misc_ps_cum decimal(20,0)")
    rows = []
    for ev, cat in [("wait/io/file/innodb/innodb_log_file", "LOG"), ("wait/io/file/innodb/innodb_data_file", "DATA")]:
        rows.append(("t1", t0, ev, cat, D(0), D(0), D(0), D(0), D(0), D(0), D(0), D(0)))
        # 10 misc operations of 25 ms each in the interval; reads and writes fast.
        rows.append(("t1", t1, ev, cat, D(10), D(10), D(10), D(0), D(0), D(10_000_000_000), D(10_000_000_000),
                     D(250_000_000_000)))
    out = {r.file_category: (r.risk_level, float(r.avg_misc_ms)) for r in
           file_io_now(spark.createDataFrame(rows, cols)).collect()}
    assert out == {"LOG": ("CRITICAL", 25.0), "DATA": ("NORMAL", 25.0)}


def test_index_usage_classes(spark):
    from decimal import Decimal

    from dbpulse.plans.now import index_io_now

    t0, t1 = NOW - dt.timedelta(seconds=60), NOW
    cols = ("target_id string, collect_time timestamp, object_schema string, table_name string, index_name string, "
            "count_star_cum decimal(20,0), count_read_cum decimal(20,0), count_write_cum decimal(20,0), "
            "sum_timer_wait_ps_cum decimal(20,0)")
    # (index, reads, writes) in the interval; NULL index is access without an index.
    cases = [(None, 5, 0), (None, 0, 5), ("i_wo", 0, 5), ("i_ro", 5, 0), ("i_rh", 50, 5), ("i_wh", 5, 50),
             ("i_mx", 10, 10)]
    rows = []
    for i, (idx, r, w) in enumerate(cases):
        table = f"t{i}"
        rows.append(("t1", t0, "app", table, idx, Decimal(1), Decimal(0), Decimal(0), Decimal(0)))
        rows.append(("t1", t1, "app", table, idx, Decimal(1 + r + w), Decimal(r), Decimal(w), Decimal(1000)))
    out = {r.table_name: r.usage_class for r in index_io_now(spark.createDataFrame(rows, cols)).collect()}
    assert out == {"t0": "NO_INDEX_READ", "t1": "INSERT_OR_WRITE_PATH", "t2": "WRITE_ONLY_INDEX", "t3": "READ_ONLY",
                   "t4": "READ_HEAVY", "t5": "WRITE_HEAVY", "t6": "MIXED"}


def test_lock_tree_roots_and_kill_candidates(spark):
    from dbpulse.plans.now import lock_tree_now

    # Chain 3 -> 2 -> 1 (1 waits on 2, 2 waits on 3); 5 is blocked by a system thread; 7 by an idle blocker.
    edges = [(1, 2, 400, 20, "app"), (2, 3, 90, 30, "app"), (5, 6, 120, 60, "system user"), (7, 8, 70, None, None),
             (9, 3, 10, 30, "app")]
    df = spark.createDataFrame([("t1", NOW, *e) for e in edges],
                               "target_id string, collect_time timestamp, waiting_trx_id long, blocking_trx_id long, "
                               "wait_sec long, blocking_thread_id long, blocking_user string")
    beat = spark.createDataFrame([("t1", NOW)], "target_id string, collect_time timestamp")
    out = {r.waiting_trx_id: (r.root_blocker_yn, r.kill_candidate_yn, r.risk_level, r.risk_reason)
           for r in lock_tree_now(df, beat).collect()}
    assert out == {1: ("N", "N", "CRITICAL", "WAIT_60SEC_OVER, WAIT_300SEC_OVER"),
                   2: ("Y", "Y", "WARNING", "WAIT_60SEC_OVER"),
                   5: ("Y", "N", "WARNING", "WAIT_60SEC_OVER"),
                   7: ("Y", "N", "WARNING", "WAIT_60SEC_OVER"),
                   9: ("Y", "N", "NORMAL", None)}


def test_buffer_pool_ladder(spark):
    from decimal import Decimal

    from dbpulse.plans.now import buffer_pool_now

    # (pool, size, free, data, dirty, pending reads, pending flush list, hit per 1000)
    pools = [(0, 1000, 100, 800, 10, 0, 0, 850.0), (1, 1000, 5, 900, 10, 0, 0, 990.0),
             (2, 1000, 100, 800, 10, 0, 0, 930.0), (3, 1000, 100, 800, 700, 0, 0, 990.0),
             (4, 1000, 100, 800, 10, 60, 50, 990.0), (5, 1000, 100, 0, 0, None, None, 990.0)]
    df = spark.createDataFrame([("t1", NOW, *p) for p in pools],
                               "target_id string, collect_time timestamp, pool_id long, pool_size_pages long, "
                               "free_buffers long, database_pages long, modified_database_pages long, "
                               "pending_reads long, pending_flush_list long, hit_rate_per_1000 double")
    out = {r.pool_id: (r.risk_level, r.risk_reason) for r in buffer_pool_now(df).collect()}
    assert out == {0: ("CRITICAL", "BUFFER_HIT_LOW"), 1: ("CRITICAL", "FREE_BUFFERS_LOW"),
                   2: ("WARNING", "BUFFER_HIT_LOW"), 3: ("WARNING", "DIRTY_PAGES_HIGH"),
                   4: ("WARNING", "IO_PENDING_HIGH"), 5: ("NORMAL", None)}
    row = {r.pool_id: r for r in buffer_pool_now(df).collect()}[5]
    assert row.dirty_pct is None and row.free_pct == Decimal("10.000000")


def test_table_lock_ladder(spark):
    from decimal import Decimal

    from dbpulse.plans.now import table_lock_now

    t0, t1 = NOW - dt.timedelta(seconds=10), NOW
    # (table, waits in 10 s, total wait ps): 150 ms avg; 200/s at 1 ms; 20 ms avg; quiet.
    cases = [("slow", 10, 1_500_000_000_000), ("busy", 2000, 2_000_000_000_000), ("warm", 10, 200_000_000_000),
             ("calm", 10, 10_000_000_000)]
    rows = []
    for table, n, ps in cases:
        rows.append(("t1", t0, "app", table, Decimal(1), Decimal(0)))
        rows.append(("t1", t1, "app", table, Decimal(1 + n), Decimal(ps)))
    df = spark.createDataFrame(rows, "target_id string, collect_time timestamp, object_schema string, "
                                     "table_name string, count_star_cum decimal(20,0), sum_timer_wait_ps_cum decimal(20,0)")
    out = {r.table_name: (r.risk_level, r.risk_reason, r.rank_lock) for r in table_lock_now(df).collect()}
    assert out == {"slow": ("CRITICAL", "LOCK_WAIT_LATENCY_HIGH", 2), "busy": ("WARNING", "LOCK_CONTENTION_HIGH", 1),
                   "warm": ("WARNING", "LOCK_WAIT_LATENCY_HIGH", 3), "calm": ("NORMAL", None, 4)}
