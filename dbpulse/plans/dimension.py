"""Keyed dimension and event tables maintained by upsert.

The statement-text dimension receives a batch of texts every minute.  Over a
whole history the final table equals applying the batches in time order with
an upsert; here that fold is computed set-based in one aggregation: per key
the winning row of the latest batch (and, for the declared update list, the
first_seen of the earliest batch).  ``operators.upsert`` holds the
incremental per-batch form used by the streaming sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbpulse.plans.ingest import sql_text_rows

SQL_TEXT_KEYS = ["target_id", "schema_name", "digest"]
SQL_TEXT_COLUMNS = ["target_id", "schema_name", "digest", "digest_text", "digest_text_hash", "sql_type",
                    "first_seen", "last_seen"]
# Columns a match updates under the declared update list.
SQL_TEXT_DECLARED_UPDATES = ["digest_text", "digest_text_hash", "sql_type", "last_seen"]


def sql_text_dimension(digest_texts: DataFrame, keep_first_seen: bool = False,
                       keys: DataFrame | None = None) -> DataFrame:
    """Final statement-text dimension after applying every batch in time order.

    Within a batch the row with the greatest last_seen wins; across batches
    the latest batch wins.  With ``keep_first_seen`` the first_seen of the
    batch that first inserted the key is kept.  With ``keys`` (target_id,
    schema_name, digest) only those entries are built: the key filter runs
    before the aggregation, so a view that needs the texts of a few
    statements never aggregates the whole text history.
    """
    rows = sql_text_rows(digest_texts)
    if keys is not None:
        rows = rows.join(keys.select(*SQL_TEXT_KEYS).distinct(), SQL_TEXT_KEYS, "left_semi")
    payload = [c for c in SQL_TEXT_COLUMNS if c not in SQL_TEXT_KEYS]
    order = F.struct("collect_time", "last_seen")
    aggs = [F.max_by(F.struct(*payload), order).alias("__win")]
    if keep_first_seen:
        # Earliest batch; inside it the row with the greatest last_seen.
        first_order = F.struct(F.col("collect_time"), F.negative(F.unix_micros("last_seen")))
        aggs.append(F.min_by(F.col("first_seen"), first_order).alias("__first_seen"))
    out = rows.groupBy(*SQL_TEXT_KEYS).agg(*aggs)
    cols = [F.col("__win." + c).alias(c) for c in payload]
    if keep_first_seen:
        cols = [F.col("__first_seen").alias(c) if c == "first_seen" else F.col("__win." + c).alias(c)
                for c in payload]
    return out.select(*SQL_TEXT_KEYS, *cols)
