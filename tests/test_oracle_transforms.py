"""Oracle-source transforms on small built snapshots, checked against brute-force versions."""

from __future__ import annotations

import datetime as dt
import random


from dbpulse.oracle import active_sessions, lock_session_pairs, os_cpu_stats, os_memory_stats, segment_topn

UTC = dt.timezone.utc
T = dt.datetime(2026, 7, 1, 9, 0, tzinfo=UTC)
SESSION = ("target_id string, collect_time timestamp, con_id int, sid long, serial long, username string, "
           "status string, type string, state string, wait_class string, event string, wait_time_micro double, "
           "sql_id string, last_call_et long, seconds_in_wait long, blocking_session long, "
           "final_blocking_session long, paddr string, taddr string")
LOCK = "target_id string, collect_time timestamp, sid long, type string, id1 long, id2 long, lmode int, request int"


def _session(sid, blocking=None, status="ACTIVE", type_="USER", user="APP", state="WAITING", taddr=None):
    return ("t1", T, 0, sid, sid * 10, user, status, type_, state, "Application", "enq: TX", 2500.0, f"sql{sid}", 5, 5,
            blocking, blocking, f"P{sid}", taddr)


def test_lock_pairs_join_waiter_holder_and_locks(spark):
    sessions = spark.createDataFrame([_session(1), _session(2, blocking=1), _session(3, blocking=1),
                                      _session(4, blocking=9)], SESSION)
    locks = spark.createDataFrame([("t1", T, 1, "TX", 77, 0, 6, 0), ("t1", T, 2, "TX", 77, 0, 0, 6),
                                   ("t1", T, 3, "TM", 55, 0, 0, 3), ("t1", T, 1, "TM", 55, 0, 3, 0),
                                   ("t1", T, 4, "UL", 1, 0, 0, 6)], LOCK)
    got = {(r.waiter_sid, r.holder_sid, r.lock_type, r.lock_mode)
           for r in lock_session_pairs(sessions, locks).collect()}
    assert got == {(2, 1, "TX", "Exclusive"), (3, 1, "TM", "Row-X"), (4, None, None, None)}


def test_active_sessions_exclude_monitor_and_sum_io(spark):
    sessions = spark.createDataFrame([_session(1, taddr="T1"), _session(2), _session(3, user="DBPULSE"),
                                      _session(4, status="INACTIVE"), _session(5, type_="BACKGROUND"),
                                      _session(6, state="ON CPU")], SESSION)
    io = spark.createDataFrame([("t1", T, 1, 10, 5, 7, 1), ("t1", T, 6, None, None, 3, None)],
                               "target_id string, collect_time timestamp, sid long, physical_reads long, "
                               "block_gets long, consistent_gets long, block_changes long")
    proc = spark.createDataFrame([("t1", T, "P1", "4242", 1, 2)], "target_id string, collect_time timestamp, "
                                 "addr string, spid string, pga_used_mem long, pga_alloc_mem long")
    trx = spark.createDataFrame([("t1", T, "T1", T, 3, 4)], "target_id string, collect_time timestamp, addr string, "
                                "start_time timestamp, used_ublk long, used_urec long")
    monitor = spark.createDataFrame([("t1", T, 2)], "target_id string, collect_time timestamp, agent_sid long")
    rows = {r.sid: r for r in active_sessions(sessions, io, proc, trx, monitor, "DBPULSE").collect()}
    assert set(rows) == {1, 6}
    assert (rows[1].logical_reads, rows[1].os_pid, rows[1].used_ublk, rows[1].wait_time_ms) == (12, "4242", 3, 3)
    assert (rows[6].logical_reads, rows[6].phys_reads, rows[6].wait_time_ms) == (3, 0, 0)


def test_segment_topn_matches_brute_force(spark):
    rnd = random.Random(5)
    stats = ["physical reads", "logical reads", "row lock waits", "buffer busy waits", "ITL waits"]
    rows = [("t1", T, 0, "own", f"obj{i}", None, None, "TABLE", s, rnd.randint(0, 50))
            for i in range(40) for s in stats]
    df = spark.createDataFrame(rows, "target_id string, collect_time timestamp, con_id int, owner string, "
                                     "object_name string, subobject_name string, tablespace_name string, "
                                     "object_type string, statistic_name string, value long")
    got = {r.object_name for r in segment_topn(df, n=3).collect()}
    by_obj = {}
    for r in rows:
        by_obj.setdefault(r[4], {})[r[8]] = r[9]
    expect = set()
    for stat in ["physical reads", "logical reads", "row lock waits", "buffer busy waits"]:
        ordered = sorted(by_obj, key=lambda o: (-by_obj[o][stat], o))
        expect |= set(ordered[:3])
    assert got == expect


def test_os_stats_pivots_and_swap_alert(spark):
    tall = [("t1", T, "BUSY_TIME", 30), ("t1", T, "IDLE_TIME", 70), ("t1", T, "NUM_CPUS", 4),
            ("t1", T, "PHYSICAL_MEMORY_BYTES", 1000), ("t1", T, "FREE_MEMORY_BYTES", 100),
            ("t1", T, "INACTIVE_MEMORY_BYTES", 50), ("t1", T, "SWAP_TOTAL_BYTES", 100), ("t1", T, "SWAP_FREE_BYTES", 65),
            ("t2", T, "PHYSICAL_MEMORY_BYTES", 10), ("t2", T, "AVAILABLE_MEMORY_BYTES", 5)]
    df = spark.createDataFrame(tall, "target_id string, collect_time timestamp, stat_name string, value long")
    cpu = os_cpu_stats(df).where("target_id = 't1'").collect()[0]
    assert (cpu.total_time_cum, cpu.nice_time_cum, cpu.cpu_count) == (100, 0, 4)
    mem = {r.target_id: r for r in os_memory_stats(df).collect()}
    assert (mem["t1"].free_memory_bytes, mem["t1"].swap_used_bytes, mem["t1"].swap_alert_level) == (150, 35, "CRITICAL")
    assert (mem["t2"].swap_alert_level, mem["t2"].swap_data_available, mem["t2"].swap_usage_pct) == ("NORMAL", "N", None)
    assert float(mem["t1"].memory_usage_pct) == 85.0


def test_alert_log_levels_keys_and_first_run(spark):
    from dbpulse.oracle import alert_log_ingest

    m = lambda s: T + dt.timedelta(seconds=s)
    # Made-up alert-log messages for the test.
    rows = [("t1", None, m(10), "ORA-00600: internal error", 1, 16, "m"),
            ("t1", 0, m(70), "ORA-1555: snapshot too old", 1, 16, "m"),
            ("t1", 0, m(75), "Thread 1 advanced to log sequence 9", 1, 16, "m"),
            ("t1", 0, m(80), "instance terminated", 1, 1, "m"),
            ("t1", 0, m(80), "instance terminated", 1, 1, "m")]
    df = spark.createDataFrame(rows, "target_id string, con_id int, originating_timestamp timestamp, "
                                     "message_text string, message_type int, message_level int, module_id string")
    out = sorted(alert_log_ingest(df).collect(), key=lambda r: r.originating_timestamp)
    assert [(r.ora_error_code, r.alert_level) for r in out] == [(600, "CRITICAL"), (1555, "WARNING"),
                                                                (None, "CRITICAL")]
    assert [r.loaded_at for r in out] == [dt.datetime(2026, 7, 1, 9, 1), dt.datetime(2026, 7, 1, 9, 2),
                                          dt.datetime(2026, 7, 1, 9, 2)]
    assert all(len(r.message_hash) == 40 and r.message_hash == r.message_hash.upper() for r in out)


def test_undo_upsert_refreshes_open_interval(spark):
    from pyspark.sql import functions as F

    from dbpulse.oracle import undo_interval_upsert, undo_intervals

    m = lambda s: T + dt.timedelta(seconds=s)
    trx = spark.createDataFrame([("t1", m(0), 1, 5, 3), ("t1", m(60), 1, 9, 4), ("t1", m(60), 2, 1, 1),
                                 ("t1", m(700), 3, 2, 8)],
                                "target_id string, collect_time timestamp, trx_id long, used_ublk long, query_sec long")
    early = undo_intervals(trx.where(F.col("collect_time") <= F.lit(m(30))))
    table = undo_interval_upsert(early.limit(0), early, F.lit(m(30)))
    assert [(r.undoblks, r.txncount) for r in table.collect()] == [(5, 1)]
    final = {r.begin_time: r for r in undo_interval_upsert(table, undo_intervals(trx), F.lit(m(700))).collect()}
    first = final[dt.datetime(2026, 7, 1, 9, 0)]
    assert (first.undoblks, first.txncount, first.maxquerylen, first.maxconcurrency) == (10, 2, 4, 2)
    assert final[dt.datetime(2026, 7, 1, 9, 10)].undoblks == 2


def test_redo_intervals_order_by_time_then_sequence(spark):
    from dbpulse.oracle import redo_switch_intervals

    m = lambda s: T + dt.timedelta(seconds=s)
    sw = spark.createDataFrame([("t1", 1, 5, m(0)), ("t1", 1, 7, m(30)), ("t1", 1, 6, m(30)), ("t1", 2, 1, m(5)),
                                ("t1", 1, 7, m(30))], "target_id string, thread int, sequence long, first_time timestamp")
    files = spark.createDataFrame([("t1", 1, "a", 100), ("t1", 1, "b", 100), ("t1", 2, "c", 200)],
                                  "target_id string, group_no int, member string, bytes long")
    out = {(r.thread, r.sequence): r for r in redo_switch_intervals(sw, files).collect()}
    assert len(out) == 4
    assert out[(1, 6)].interval_sec == 30 and out[(1, 7)].interval_sec == 0 and out[(2, 1)].interval_sec is None
    assert (out[(1, 5)].log_groups, out[(1, 5)].log_members, out[(1, 5)].max_log_bytes) == (2, 3, 200)


def test_sql_texts_and_bind_captures(spark):
    from dbpulse.oracle import active_sql_texts, bind_captures

    m = lambda s: T + dt.timedelta(seconds=s)
    stats = spark.createDataFrame(
        [("t1", 0, "a1", 0, 7, 1, 10, "APP", "mod", "select 1", m(0)),
         ("t1", 0, "a1", 0, 7, 2, 20, "APP", "mod", "select 1 -- newer", m(60)),
         ("t1", 0, "s1", 0, 7, 1, 10, "SYS", "mod", "select sys", m(0)),
         ("t1", 0, "z1", 0, 0, 1, 10, "APP", "mod", "no plan", m(0))],
        "target_id string, con_id int, sql_id string, child_number int, plan_hash_value long, executions long, "
        "elapsed_time long, parsing_schema_name string, module string, sql_text string, last_active_time timestamp")
    texts = {r.sql_id: r.sql_text for r in active_sql_texts(stats).collect()}
    assert texts == {"a1": "select 1 -- newer"}
    binds = spark.createDataFrame(
        [("t1", 0, "a1", 0, ":B1", 1, "NUMBER", "5", m(0)), ("t1", 0, "a1", 0, ":B1", 1, "NUMBER", "5", m(0)),
         ("t1", 0, "a1", 0, ":B2", 2, "NUMBER", None, m(0)), ("t1", 0, "s1", 0, ":B1", 1, "NUMBER", "9", m(0)),
         ("t1", 0, "a1", 0, ":B1", 1, "NUMBER", "6", m(60))],
        "target_id string, con_id int, sql_id string, child_number int, bind_name string, position int, "
        "datatype_string string, value_string string, last_captured timestamp")
    got = sorted((r.sql_id, r.position, r.value_string) for r in bind_captures(binds, stats).collect())
    assert got == [("a1", 1, "5"), ("a1", 1, "6")]


def test_plan_key_set_unions_four_sources(spark):
    from dbpulse.oracle import plan_key_set, plan_upsert

    m = lambda s: T + dt.timedelta(seconds=s)
    rows = []
    for i in range(30):
        rows.append(("t1", m(600), 0, f"q{i:02d}", 0, 100 + i, 1000 - i, i, 1, "APP", m(600 - 400 - i)))
    rows.append(("t1", m(600), 0, "sys", 0, 999, 10 ** 9, 10 ** 9, 1, "SYS", m(600)))
    rows.append(("t1", m(600), 0, "new", 0, 555, 1, 0, 1, "APP", m(599)))
    rows.append(("t1", m(600), 0, "run", 0, 777, 1, 0, 0, "APP", m(0)))
    stats = spark.createDataFrame(rows, "target_id string, collect_time timestamp, con_id int, sql_id string, "
                                        "child_number int, plan_hash_value long, elapsed_time long, buffer_gets long, "
                                        "executions long, parsing_schema_name string, last_active_time timestamp")
    active = spark.createDataFrame([("t1", m(600), 0, "run", 0)], "target_id string, collect_time timestamp, "
                                   "con_id int, sql_id string, child_number int")
    keys = {r.sql_id for r in plan_key_set(stats, active, top_elapsed=3, top_gets=2).collect()}
    assert keys == {"q00", "q01", "q02", "q29", "q28", "run", "new"}
    lines = spark.createDataFrame([("t1", m(0), 0, "run", 0, 777, 0), ("t1", m(60), 0, "run", 0, 777, 0),
                                   ("t1", m(60), 0, "sys", 0, 999, 0)],
                                  "target_id string, collect_time timestamp, con_id int, sql_id string, "
                                  "child_number int, plan_hash_value long, id int")
    kept = [(r.sql_id, r.collect_time) for r in plan_upsert(lines, plan_key_set(stats, active, 3, 2)).collect()]
    assert kept == [("run", dt.datetime(2026, 7, 1, 9, 1))]


def test_recovery_area_and_tablespace_usage(spark):
    from dbpulse.oracle import recovery_area_usage, tablespace_usage

    dest = spark.createDataFrame([("t1", T, 1000, 400, 100, 9)], "target_id string, collect_time timestamp, "
                                 "space_limit_bytes long, space_used_bytes long, space_reclaimable_bytes long, "
                                 "number_of_files long")
    usage = spark.createDataFrame([("t1", T, "ARCHIVED LOG", 20.0, 5.0, 4), ("t1", T, "REDO LOG", 10.0, 0.0, 3),
                                   ("t1", T, "AUXILIARY DATAFILE COPY", 6.0, 1.0, 1), ("t1", T, "ZZZ", 4.0, 4.0, 1)],
                                  "target_id string, collect_time timestamp, file_type string, percent_space_used double, "
                                  "percent_space_reclaimable double, number_of_files long")
    r = recovery_area_usage(dest, usage).collect()[0]
    assert (float(r.usage_pct), float(r.real_usage_pct)) == (40.0, 30.0)
    assert (r.archived_log_used_pct, r.redo_log_file_count, r.backup_piece_used_pct) == (20.0, 3, None)
    assert (r.other_used_pct, r.other_reclaimable_pct, r.other_file_count) == (10.0, 5.0, 2)
    metrics = spark.createDataFrame([("t1", T, "USERS", 50, 100, 50.0), ("t1", T, "TEMP", 10, 100, 10.0)],
                                    "target_id string, collect_time timestamp, tablespace_name string, used_space long, "
                                    "tablespace_size long, used_percent double")
    spaces = spark.createDataFrame([("t1", "USERS", 8192), ("t1", "TEMP", 8192)],
                                   "target_id string, tablespace_name string, block_size long")
    files = spark.createDataFrame([("t1", T, "USERS", "YES", 0, 1048576), ("t1", T, "USERS", "YES", 4194304, 1048576),
                                   ("t1", T, "USERS", "NO", 0, 2097152)],
                                  "target_id string, collect_time timestamp, tablespace_name string, "
                                  "autoextensible string, maxbytes long, bytes long")
    rows = {r.tablespace_name: r for r in tablespace_usage(metrics, spaces, files).collect()}
    assert (rows["USERS"].autoextend_yn, float(rows["USERS"].max_size_mb)) == ("YES", 7.0)
    assert (rows["TEMP"].autoextend_yn, float(rows["TEMP"].max_size_mb), float(rows["TEMP"].used_mb)) == ("NO", 0.78, 0.08)

