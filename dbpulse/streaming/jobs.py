"""Structured Streaming forms of the ingest, dimension and delta jobs.

Every stream reads arriving files of a raw table and commits each micro-batch
with ``foreachBatch``, in a write that a repeat of the batch repeats exactly, so
a restart from the checkpoint neither loses nor repeats rows:

* status ingest and slow-log load insert what is absent (anti join on the key
  against the sink's affected date partitions, then append);
* statement texts, digest deltas and alert episodes go to a change log with one
  partition per batch, from which readers take the newest row per key;
* digest deltas, workload minutes and alert episodes keep each series' recent
  snapshots as keyed state (``streaming.state``) and read nothing landed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dbpulse.functions.columns import DEC, minute_bucket, numeric_or_null
from dbpulse.operators.counters import deltas_of_pairs
from dbpulse.operators.upsert import pick_per_key
from dbpulse.plans import ingest
from dbpulse.plans.dimension import SQL_TEXT_COLUMNS, SQL_TEXT_KEYS
from dbpulse.plans.now import WORKLOAD_COUNTERS, WORKLOAD_GAUGES
from dbpulse.plans.trends import workload_minute_rates
from dbpulse.sources.sinks import grouped_for_write
from dbpulse.streaming import state
from dbpulse.streaming.state import one_row_per_snapshot, with_previous

DIGEST_COUNTERS = ["count_star_cum", "sum_timer_wait_ps_cum", "sum_lock_time_ps_cum", "sum_rows_examined_cum"]
DIGEST_GAP_SEC = 120
STATUS_GAP_SEC = 15


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving files of a raw table as a stream (folder of files, or one file)."""
    from dbpulse.session import ensure_utc

    ensure_utc(spark)
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A single-file dataset is matched by a glob so the source lists its folder.
    source = path[:-1] + "[t]" if _is_file(spark, path) else path
    return reader.parquet(source)


def _read_sink(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def landed_rows(spark: SparkSession, path: str) -> DataFrame:
    """A landed table with ``target_id`` as text, whatever its folder names look like."""
    found = spark.read.parquet(path).schema
    schema = T.StructType([T.StructField(f.name, T.StringType() if f.name == "target_id" else f.dataType) for f in found])
    return spark.read.schema(schema).parquet(path)


def insert_if_absent(spark: SparkSession, rows: DataFrame, path: str, keys: list[str], time_col: str,
                     shape: Callable[[DataFrame, Callable[[DataFrame], DataFrame]], DataFrame] | None = None) -> None:
    """Append the rows whose key is not yet in the date-partitioned sink at ``path``.

    ``shape(rows, arrange)`` makes the landed rows, if ``rows`` are raw.  It has
    ``arrange`` pick the absent ones and group them before it derives columns.
    """
    def absent(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("collect_date", F.to_date(F.col(time_col)))
        existing = _read_sink(spark, path, rows.schema)
        dates = rows.select("collect_date").distinct()
        present = existing.join(dates, ["collect_date"], "left_semi").select(*keys)
        return grouped_for_write(rows.join(present, keys, "left_anti"), ["target_id", "collect_date"])

    new = shape(rows, absent) if shape else absent(rows)
    new.write.mode("append").partitionBy("target_id", "collect_date").parquet(path)


def _run(query_df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
         available_now: bool = True, processing_time: str | None = None, update: bool = False):
    writer = query_df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("update") if update else writer
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


# ---- status ingest -------------------------------------------------------------

def status_ingest(spark: SparkSession, source: DataFrame, sink: str, checkpoint: str, **trigger):
    """Land arriving status lists as typed global-status rows, each key once."""
    keys = ["target_id", "collect_time", "variable_name"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        insert_if_absent(spark, batch, sink, keys, "collect_time", shape=ingest.global_status)

    return _run(source, handle, checkpoint, **trigger)


# ---- slow log ------------------------------------------------------------------

def _overwrite_partitions(spark: SparkSession, path: str, rows: DataFrame, keys: list[str], time_col: str) -> None:
    """Replace rows with the same key in the touched (target, date) partitions of ``path``."""
    rows = rows.withColumn("collect_date", F.to_date(F.col(time_col)))
    existing = _read_sink(spark, path, rows.schema)
    touched = rows.select("target_id", "collect_date").distinct()
    kept = existing.join(touched, ["target_id", "collect_date"], "left_semi").join(rows.select(*keys), keys, "left_anti")
    # Materialise before overwriting the folder it was read from.
    merged = kept.unionByName(rows).checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("target_id", "collect_date").parquet(path))


def slow_log_dedup(spark: SparkSession, source: DataFrame, sink: str, checkpoint: str, **trigger):
    """Load overlapping slow-log re-reads, keeping each entry's copy from the earliest batch time.

    An earlier copy that arrives late replaces the stored one.
    """
    keys = ["target_id", "start_time", "sql_hash"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = ingest.slow_log_events(batch)
        stored = _read_sink(spark, sink, rows.withColumn("collect_date", F.to_date("start_time")).schema)
        days = rows.select(F.to_date("start_time").alias("collect_date")).distinct()
        held = stored.join(days, "collect_date", "left_semi").select(*keys, F.col("collect_time").alias("held_since"))
        earlier = rows.join(held, keys).where("collect_time < held_since").select(*rows.columns)
        if not earlier.isEmpty():
            _overwrite_partitions(spark, sink, earlier, keys, "start_time")
        insert_if_absent(spark, rows, sink, keys, "start_time")

    return _run(source, handle, checkpoint, **trigger)


# ---- change log ----------------------------------------------------------------

def log_changes(rows: DataFrame, path: str, batch_id: int, writer: str) -> None:
    """Write one batch's changes as a partition of their own; writing the batch again replaces it.

    ``writer`` names the stream by its checkpoint: one with a new checkpoint
    counts its batches from 0 again and replaces none of the earlier ones.
    """
    stream = hashlib.sha256(writer.encode()).hexdigest()[:16]
    rows.withColumn("written", F.current_timestamp()).write.mode("overwrite").parquet(f"{path}/writer={stream}/batch={batch_id}")


def newest_changes(spark: SparkSession, path: str, keys: list[str], order: Column | None = None) -> DataFrame:
    """The newest row per key of a change log: by ``order``, or by when it was written."""
    log = spark.read.option("basePath", path).parquet(f"{path}/writer=*/batch=*")
    newest = pick_per_key(log, keys, F.struct("written", "batch") if order is None else order)
    return newest.select(*[c for c in log.columns if c not in ("written", "writer", "batch")])


# ---- statement text ------------------------------------------------------------

def sql_text_upsert(spark: SparkSession, source: DataFrame, sink: str, checkpoint: str, **trigger):
    """Log arriving statement-text batches, one row per key; the newest batch time wins."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = pick_per_key(ingest.sql_text_rows(batch), SQL_TEXT_KEYS, F.struct("collect_time", "last_seen"))
        log_changes(rows.withColumnRenamed("collect_time", "batch_time"), sink, batch_id, checkpoint)

    return _run(source, handle, checkpoint, **trigger)


def sql_text_result(spark: SparkSession, sink: str) -> DataFrame:
    """The text dimension as logged so far."""
    return newest_changes(spark, sink, SQL_TEXT_KEYS, F.struct("batch_time", "last_seen")).select(*SQL_TEXT_COLUMNS)


# ---- digest deltas ---------------------------------------------------------------

DIGEST_KEYS = ["target_id", "schema_name", "digest"]
DIGEST_DELTA = dict(zip(DIGEST_COUNTERS, ["delta_count", "delta_timer_ps", "delta_lock_ps", "delta_rows_examined"], strict=True))


def digest_delta(spark: SparkSession, source: DataFrame, sink: str, checkpoint: str, lateness_sec: float = 86400.0, **trigger):
    """Log per-digest counter deltas as snapshots arrive.

    A late row takes its place in time order and the one after it is logged
    again, if it arrives within ``lateness_sec`` of the digest's newest one.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        deltas = deltas_of_pairs(batch, "collect_time", DIGEST_COUNTERS, DIGEST_GAP_SEC)
        log_changes(deltas.select(*DIGEST_KEYS, "collect_time", "prev_collect_time",
                                  *[F.col(f"d_{c}").cast("decimal(20,0)").alias(o) for c, o in DIGEST_DELTA.items()]), sink, batch_id, checkpoint)

    rows = ingest.digest_rows(source)
    return _run(with_previous(rows, DIGEST_KEYS, DIGEST_COUNTERS, lateness_sec), handle, checkpoint, update=True, **trigger)


def digest_delta_result(spark: SparkSession, sink: str) -> DataFrame:
    """Every digest interval as logged so far."""
    return newest_changes(spark, sink, [*DIGEST_KEYS, "collect_time"]).select(
        *DIGEST_KEYS, "collect_time", "prev_collect_time", *DIGEST_DELTA.values())


# ---- workload minutes --------------------------------------------------------------

def workload_minute(spark: SparkSession, source: DataFrame, sink: str, checkpoint: str, **trigger):
    """Per-minute workload rates per target, each minute written once, when a later one has begun."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        deltas = deltas_of_pairs(batch, "collect_time", list(WORKLOAD_COUNTERS), STATUS_GAP_SEC)
        log_changes(workload_minute_rates(deltas.withColumn("bucket_time", minute_bucket("collect_time"))), sink, batch_id, checkpoint)

    names = {**WORKLOAD_COUNTERS, **WORKLOAD_GAUGES}
    listed = source.where(ingest.status_category("variable_name").isNotNull())
    return _run(with_previous(_status_values(listed, names), ["target_id"], list(names)), handle, checkpoint, update=True, **trigger)


def workload_minute_result(spark: SparkSession, sink: str) -> DataFrame:
    """Every minute written so far."""
    return newest_changes(spark, sink, ["target_id", "bucket_time"])


def _status_values(rows: DataFrame, names: dict[str, str]) -> DataFrame:
    """Status lists with a column for each of the variables, mostly one row per snapshot."""
    value = numeric_or_null("variable_value", DEC)
    wide = rows.select("target_id", "collect_time", *[
        F.when(F.upper("variable_name") == name.upper(), value).alias(out) for out, name in names.items()])
    return one_row_per_snapshot(wide, ["target_id"], list(names))


# ---- alert episodes ------------------------------------------------------------------

ALERT_VARIABLES = {"threads": "Threads_running", "waits": "Innodb_row_lock_current_waits"}


def alert_episodes(spark: SparkSession, source: DataFrame, sink: str, checkpoint: str, **trigger):
    """Log each server's alert episodes as they begin, grow, join and split."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        log_changes(batch, sink, batch_id, checkpoint)

    changes = state.alert_episodes(_status_values(source, ALERT_VARIABLES), ["target_id"], list(ALERT_VARIABLES))
    return _run(changes, handle, checkpoint, update=True, **trigger)


def alert_episodes_result(spark: SparkSession, sink: str) -> DataFrame:
    """The episodes as logged so far; one still open counts."""
    return newest_changes(spark, sink, ["target_id", "start_time"]).where("end_time is not null")


def drop_partition_column(df: DataFrame) -> DataFrame:
    return df.drop("collect_date") if "collect_date" in df.columns else df
