"""Run reference SQL in DuckDB and compare its rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("status_counters", "digest_stats", "digest_texts", "session_snapshots", "lock_waits",
          "object_wait_stats", "file_io", "buffer_pools", "slow_log", "setting_snapshots",
          "host_samples", "collector_health", "digest_history", "instance_history", "oracle_sql", "oracle_system_stats")


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (decimal.Decimal, float, int)) and not isinstance(v, bool):
        return float(v)
    return v


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def _key(row):
    return tuple((v is None, "" if v is None else (str(type(v)), v)) for v in row)


def compare(spark_df, data_dir: str, sql: str, max_report: int = 5) -> list[str]:
    """Differences between the Spark result and the SQL result (empty when equal)."""
    cols, rows = duck_rows(data_dir, sql)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return [f"columns differ: spark={spark_df.columns} sql={cols}"]
    left = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)
    if len(left) != len(right):
        problems.append(f"row count spark={len(left)} sql={len(right)}")
        lset = {tuple(r) for r in left}
        rset = {tuple(r) for r in right}
        for r in list(lset - rset)[:max_report]:
            problems.append(f"only spark: {r}")
        for r in list(rset - lset)[:max_report]:
            problems.append(f"only sql: {r}")
        return problems
    for a, b in zip(left, right):
        if not all(_close(x, y) for x, y in zip(a, b)):
            diff = [(c, x, y) for c, x, y in zip(cols, a, b) if not _close(x, y)]
            problems.append(f"row differs {diff} in {a}")
            if len(problems) >= max_report:
                break
    return problems
