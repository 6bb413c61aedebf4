"""Bulk-load text export: exact round trip of every row, odd text included."""

from __future__ import annotations

import datetime as dt

from dbpulse.sources.sinks import copy_text_lines

UTC = dt.timezone.utc


def _decode_field(text):
    if text == "\\N":
        return None
    out, i = [], 0
    while i < len(text):
        ch = text[i]
        if ch == "\\":
            nxt = text[i + 1]
            out.append({"\\": "\\", "t": "\t", "n": "\n", "r": "\r"}[nxt])
            i += 2
        else:
            out.append(ch)
            i += 1
    return "".join(out)


def test_lines_decode_back_to_rows(spark):
    # Made-up session rows with tabs, newlines, backslashes, non-Latin text and NULLs.
    rows = [("t1", dt.datetime(2026, 1, 2, 3, 4, 5, 6, tzinfo=UTC), 7, "a\tb\nc\\d\re", 0.1, None),
            ("t2", dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=UTC), None, "привет 世界", 1e-5, "\\N"),
            ("t3", None, -1, "", 123456789.123, "x")]
    df = spark.createDataFrame(rows, "target_id string, ts timestamp, n long, txt string, d double, s string")
    lines = [r.line for r in copy_text_lines(df).collect()]
    assert all("\n" not in line and "\r" not in line for line in lines)
    decoded = []
    for line in lines:
        f = [_decode_field(x) for x in line.split("\t")]
        ts = dt.datetime.strptime(f[1], "%Y-%m-%d %H:%M:%S.%f") if f[1] is not None else None
        decoded.append((f[0], ts, int(f[2]) if f[2] is not None else None, f[3],
                        float(f[4]) if f[4] is not None else None, f[5]))
    expect = [(a, b.astimezone(UTC).replace(tzinfo=None) if b else None, c, d, e, g) for a, b, c, d, e, g in rows]
    assert sorted(decoded, key=str) == sorted(expect, key=str)
    assert "0.1" in lines[0].split("\t") or any("0.1" == x for line in lines for x in line.split("\t"))
