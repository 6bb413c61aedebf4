"""Access to the raw telemetry tables of a data folder.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Reads are lazy:
columns and filters a job does not need are pruned at the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "status_counters", "digest_stats", "digest_texts", "session_snapshots", "lock_waits",
    "object_wait_stats", "file_io", "buffer_pools", "slow_log", "setting_snapshots",
    "host_samples", "collector_health", "digest_history", "instance_history", "oracle_sql", "oracle_system_stats",
)


class Tables:
    """Lazily opened raw tables under one folder (or explicit DataFrames)."""

    def __init__(self, spark: SparkSession, root: str | None = None, **frames: DataFrame):
        from dbpulse.session import ensure_utc

        ensure_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._frames: dict[str, DataFrame] = dict(frames)

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"table {name} was not given and no folder is set")
        return f"{self.root}/{name}.parquet"

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(self.path(name))
        return self._frames[name]
