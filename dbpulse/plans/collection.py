"""One collection over all modules: gate, check, land and report every run.

A run is one snapshot of one server.  What a module reads is checked against
its column contract first; each run then lands whole or not at all, and has a
health row whatever happens to it.  Modules don't wait for each other, and one
that breaks leaves the others alone.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dbpulse.operators.asof import asof_fill
from dbpulse.plans import ingest
from dbpulse.plans.health import PS_MODULES
from dbpulse.session import fresh_output_dir
from dbpulse.sources.collect import bind_positional, reject_binary, trim_strings, with_types
from dbpulse.sources.sinks import append_partitioned, read_partitioned

LOG = logging.getLogger(__name__)
RUN = ["target_id", "collect_time"]
HEALTH = "target_id string, collect_time timestamp, module_name string, status string, rows_collected bigint, message string"

OBJECT_WAITS = (
    "target_id string, collect_time timestamp, source string, object_schema string, table_name string, index_name string, "
    "count_star_cum bigint, sum_timer_wait_ps_cum decimal(20,0), count_read_cum bigint, sum_timer_read_ps_cum decimal(20,0), "
    "count_write_cum bigint, sum_timer_write_ps_cum decimal(20,0), count_fetch_cum bigint, count_insert_cum bigint, "
    "count_update_cum bigint, count_delete_cum bigint")


@dataclass(frozen=True)
class Module:
    """What a module reads, the columns it expects there, and the rows it lands.

    If ``rows`` drops copies, it takes a second argument: how to arrange the rest for their files.
    """

    name: str
    source: str
    columns: str
    rows: Callable[..., DataFrame]
    where: str = "true"
    drops_copies: bool = False

    @property
    def schema(self) -> T.StructType:
        return T.StructType.fromDDL(self.columns)


MODULES = (
    Module("GLOBAL_STATUS", "status_counters",
           "target_id string, collect_time timestamp, variable_name string, variable_value string", ingest.global_status, drops_copies=True),
    Module("BUFFER_POOL", "buffer_pools",
           "target_id string, collect_time timestamp, pool_id bigint, pool_size_pages bigint, free_buffers bigint, "
           "database_pages bigint, old_database_pages bigint, modified_database_pages bigint, pending_reads bigint, "
           "pending_flush_lru bigint, pending_flush_list bigint, number_pages_read_cum decimal(20,0), "
           "number_pages_created_cum decimal(20,0), number_pages_written_cum decimal(20,0), number_pages_get_cum decimal(20,0), "
           "hit_rate_per_1000 double, pages_made_young_cum decimal(20,0), pages_not_made_young_cum decimal(20,0)",
           ingest.buffer_pool),
    Module("ACTIVE_SESSION", "session_snapshots",
           "target_id string, collect_time timestamp, thread_id bigint, processlist_id bigint, user_name string, host string, "
           "db_name string, command string, proc_state string, time_sec bigint, time_ms double, wait_event string, digest string, "
           "sql_text string, lock_time_ms double, rows_examined bigint, rows_sent bigint, trx_id bigint, trx_state string, "
           "trx_started timestamp, trx_wait_started timestamp, trx_rows_locked bigint, trx_rows_modified bigint, "
           "trx_isolation_level string", ingest.active_session),
    Module("SQL_DIGEST", "digest_stats",
           "target_id string, collect_time timestamp, schema_name string, digest string, count_star_cum bigint, "
           "sum_timer_wait_ps_cum decimal(20,0), max_timer_wait_ps decimal(20,0), sum_lock_time_ps_cum decimal(20,0), "
           "sum_rows_examined_cum bigint, sum_rows_sent_cum bigint, sum_rows_affected_cum bigint, "
           "sum_created_tmp_disk_tables_cum bigint, sum_no_index_used_cum bigint, sum_errors_cum bigint, first_seen timestamp, "
           "last_seen timestamp", ingest.sql_digest, drops_copies=True),
    Module("INDEX_IO", "object_wait_stats", OBJECT_WAITS, ingest.index_io, "source = 'index_io'"),
    Module("TABLE_LOCK", "object_wait_stats", OBJECT_WAITS, ingest.table_lock, "source = 'table_lock'"),
    Module("FILE_IO", "file_io",
           "target_id string, collect_time timestamp, event_name string, count_star_cum bigint, count_read_cum bigint, "
           "sum_timer_read_ps_cum decimal(20,0), sum_bytes_read_cum decimal(20,0), count_write_cum bigint, "
           "sum_timer_write_ps_cum decimal(20,0), sum_bytes_write_cum decimal(20,0), count_misc_cum bigint, "
           "sum_timer_misc_ps_cum decimal(20,0), sum_timer_wait_ps_cum decimal(20,0)", ingest.file_io),
)


def collect(source_of: Callable[[str], DataFrame], capability: DataFrame, folder: str,
            modules: tuple[Module, ...] = MODULES) -> DataFrame:
    """Land every module's new snapshots under ``folder`` and return the health rows of their runs.

    ``source_of`` gives a module's source by name; ``capability`` has what each
    server can deliver, per settings snapshot.  Metric tables are named after
    their modules, and the health rows are appended to ``collector_health``.
    A snapshot is meant to be collected once.
    """
    spark = capability.sparkSession
    with ThreadPoolExecutor(len(modules)) as pool:
        done = list(pool.map(lambda module: _collect_module(module, source_of, capability, folder), modules))
    reports = [report for report in done if report is not None]
    rows = reduce(DataFrame.unionByName, reports, spark.createDataFrame([], HEALTH))
    path = fresh_output_dir(spark, "health-batch")
    rows.write.parquet(path)
    batch = spark.read.parquet(path)
    append_partitioned(batch, f"{folder}/collector_health")
    return batch


def _collect_module(module: Module, source_of: Callable[[str], DataFrame], capability: DataFrame, folder: str) -> DataFrame | None:
    """Health rows of a module's runs; None if its source can't be read, so that no run is known."""
    try:
        source = source_of(module.source)
        runs = source.where(module.where).select(*[F.col(c).try_cast(t).alias(c) for c, t in zip(RUN, ("string", "timestamp"), strict=True)])
        runs = runs.distinct()
        runs.schema  # the columns of a run are there
    except PySparkException as error:
        LOG.warning("%s has no readable source: %s", module.name, error)
        return None
    try:
        return _land(module, source, capability, folder)
    except (PySparkException, Py4JError, TypeError, ValueError) as error:
        LOG.warning("%s failed: %s", module.name, error)
        failed = gated(module, runs, capability).withColumn("unreadable", F.lit(True))
        return _health(module, failed, str(error).splitlines()[0])


def _land(module: Module, source: DataFrame, capability: DataFrame, folder: str) -> DataFrame:
    """Append the rows of the module's good runs to its metric table in one commit, then count them by run."""
    spark = source.sparkSession
    reject_binary(source)
    typed = with_types(bind_positional(source, module.schema.names), module.schema, "unreadable").where(module.where)
    runs = _kept(gated(module, typed.groupBy(*RUN).agg(F.max("unreadable").alias("unreadable")), capability), f"runs-{module.name.lower()}")
    if module.drops_copies:  # a shuffle by run serves to find the copies, too
        good = typed.drop("unreadable").join(runs.where("skipped or unreadable").select(*RUN), RUN, "left_anti")
    else:
        good = without_spells(typed.drop("unreadable"), _kept(held_back(runs), f"held-back-{module.name.lower()}"))

    def shape(source: DataFrame, arrange: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return trim_strings(module.rows(source, arrange) if module.drops_copies else module.rows(arrange(source)))

    table = f"{folder}/{module.name.lower()}"
    append_partitioned(good, table, shape=shape)
    landed = read_partitioned(spark, table, good.select(*RUN).schema).groupBy(*RUN).agg(F.count(F.lit(1)).alias("landed"))
    return _health(module, runs.join(landed, RUN, "left"), "a value does not fit its column")


def _kept(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written to a new folder and read from there, so that Spark knows their size."""
    path = fresh_output_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def held_back(runs: DataFrame) -> DataFrame:
    """Spells of skipped or unreadable runs with no good run between them, within each server's hour.

    A server that is skipped for long has a row per hour instead of one per run,
    so sources needn't be shuffled to leave its rows out.
    """
    held = F.col("skipped") | F.col("unreadable")
    hour = runs.withColumn("hour", F.date_trunc("hour", "collect_time"))
    good_before = F.count_if(~held).over(Window.partitionBy("target_id", "hour").orderBy("collect_time"))
    return (hour.withColumn("good_before", good_before).where(held).groupBy("target_id", "hour", "good_before")
            .agg(F.min("collect_time").alias("since"), F.max("collect_time").alias("until")).drop("good_before"))


def without_spells(rows: DataFrame, spells: DataFrame) -> DataFrame:
    """The rows of runs outside the spells."""
    inside = ((rows["target_id"] == spells["target_id"]) & (F.date_trunc("hour", rows["collect_time"]) == spells["hour"])
              & rows["collect_time"].between(spells["since"], spells["until"]))
    return rows.join(spells, inside, "left_anti")


def gated(module: Module, runs: DataFrame, capability: DataFrame) -> DataFrame:
    """The runs with ``skipped``: the server could not deliver the module's rows at that time."""
    if module.name not in PS_MODULES:
        return runs.withColumn("skipped", F.lit(False))
    known = {"schema_yn": (F.lit(True), F.col("performance_schema_yn"))}
    return (asof_fill(runs, capability, ["target_id"], "collect_time", "collect_time", known)
            .withColumn("skipped", F.coalesce(F.col("schema_yn") != "Y", F.lit(False))).drop("schema_yn"))


def _health(module: Module, runs: DataFrame, failure: str) -> DataFrame:
    status = F.when(F.col("skipped"), "SKIP").when(F.col("unreadable"), "FAIL").otherwise("OK")
    landed = F.coalesce("landed", F.lit(0).cast("bigint")) if "landed" in runs.columns else F.lit(None).cast("bigint")
    return runs.select(*RUN, F.lit(module.name).alias("module_name"), status.alias("status"),
                       F.when(status == "OK", landed).alias("rows_collected"),
                       F.when(status == "FAIL", F.lit(failure)).alias("message"))


def collected_runs(spark: SparkSession, source_of: Callable[[str], DataFrame], folder: str) -> DataFrame:
    """Collect everything and list the runs: target_id, module_name, collect_time, status, rows_collected."""
    capability = ingest.target_capability(source_of("setting_snapshots"))
    return collect(source_of, capability, folder).select("target_id", "module_name", "collect_time", "status", "rows_collected")
