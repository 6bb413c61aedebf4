"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file is a plain SQL statement over the raw tables,
registered as views under their table names.  The test suite runs them in
DuckDB and compares the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


# Streaming jobs whose drained result equals a batch query's result.
STREAM_EQUIVALENTS = {
    "stream_status_ingest": "ingest_global_status",
    "stream_slow_log_dedup": "ingest_slow_log",
    "stream_sql_text_upsert": "upsert_sql_text",
    "stream_digest_delta": "digest_delta_history",
}


def all_queries() -> dict[str, str]:
    """Query name -> SQL text for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    for stream_name, batch_name in STREAM_EQUIVALENTS.items():
        out[stream_name] = out[batch_name]
    return dict(sorted(out.items()))
