"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dbpulse.session import checkpoint_dir


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) of every linked node; a component is named after its smallest node.

    Nodes are bigint.  Rounds of star contraction: every node's neighbours are
    tied to the smallest among them, first the larger neighbours, then the
    smaller ones, until nothing changes.  The number of rounds grows with the
    logarithm of the longest chain.  Each round is checkpointed in the shared
    folder, so a lost executor costs no more than that round.
    """
    checkpoint_dir(links.sparkSession)
    a, b = F.col(left), F.col(right)
    stars = (links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
             .distinct().checkpoint())
    seen = None
    while (now := _checksum(stars)) != seen:
        seen = now
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        low = both.groupBy("node").agg(F.min("root").alias("low"))
        larger = (both.join(low, "node").where("root > node")
                  .select(F.col("root").alias("node"), F.least("low", "node").alias("root")).distinct())
        low = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(low, "node")
        stars = (smaller.select("node", F.col("low").alias("root"))
                 .unionByName(smaller.where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root")))
                 .distinct().checkpoint())
    roots = stars.select(F.col("root").alias("node")).distinct()
    return stars.select("node", F.col("root").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))


def _checksum(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())
