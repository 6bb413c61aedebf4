"""MinHash fingerprints of documents, their likeness, and near-duplicate search by signature bands."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbpulse.llm.components import connected_components
from dbpulse.session import checkpoint_dir, ship_package

SHINGLE, SIMILARITY = 5, 0.8
PERMUTATIONS, ROWS = 126, 6  # 21 bands of 6: a pair with similarity 0.8 shares one in 998 of 1000 cases
_RANDOM = np.random.default_rng(20)
#: Universal hashes x -> (a x + b mod 2^64) >> 48 with odd a.
A = _RANDOM.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
B = _RANDOM.integers(0, 1 << 63, PERMUTATIONS, dtype=np.uint64)
PIECE = 1 << 12
#: Documents of a band that one task compares with the others of that band.
BLOCK = 256


def shingle_hashes(text: str) -> np.ndarray:
    """Distinct hashes of the lower-case text's word shingles; fewer words count as one shingle, none as an empty one."""
    words = text.lower().encode("utf-8", "replace").split()
    parts = [words[i:] for i in range(SHINGLE)] if len(words) >= SHINGLE else [[b" ".join(words)]]
    return np.unique(np.fromiter((xxhash.xxh64_intdigest(b" ".join(s)) for s in zip(*parts, strict=False)), np.uint64))


def signature(text: str) -> np.ndarray:
    """The smallest value of each permutation over the text's shingles, 16 bits each."""
    hashes, least = shingle_hashes(text), np.full(PERMUTATIONS, ~np.uint64(0))
    for start in range(0, len(hashes), PIECE):
        np.minimum(least, (hashes[start:start + PIECE, None] * A + B).min(axis=0), out=least)
    return (least & np.uint64(0xFFFF)).astype(">u2")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal places: an estimate of the Jaccard similarity of both texts' shingles."""
    return float((a == b).mean())


def _slices(docs: DataFrame, count: int) -> tuple[np.ndarray, dict[int, int]]:
    """Borders that cut the ids into ``count`` even slices, and for the largest id of each slice the slice before it."""
    spread = [i / count for i in range(1, count)] or [0.5]
    borders = np.unique(np.array(docs.select(F.percentile_approx("doc_id", spread, 10 * count)).first()[0] or [], np.int64))
    heads = docs.groupBy(_slice(borders).alias("slice")).agg(F.max("doc_id").alias("head")).orderBy(F.desc("slice")).collect()
    return borders, {row.head: heads[i - 1].slice for i, row in enumerate(heads)}


def _slice(borders: np.ndarray) -> Column:
    def find(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(borders, ids.to_numpy(zero_copy_only=False)).astype(np.int32))

    return F.arrow_udf(find, "int")(F.col("doc_id"))


def fingerprint_report(docs: DataFrame, slices: int | None = None) -> DataFrame:
    """Fingerprints of every text and of an edited copy of it, and how alike they are.

    The edited text has its last third of code points (rounded down) replaced
    by as many from the start of the next document, in descending doc_id; after
    the last comes the first.  Columns: doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next.  A null text
    counts as empty; a null doc_id comes last.

    Documents are dealt to slices of neighbouring ids and read there in order,
    so each text is shuffled once and held beside its neighbour only; the first
    document of a slice is also sent to the end of the slice before it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    count = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    borders, before = _slices(placed.select("doc_id"), count)
    own = F.struct(_slice(borders).alias("slice"), F.lit(False).alias("lent"))

    def lend(ids: pa.Array) -> pa.Array:
        return pa.array([before.get(i) for i in ids.to_pylist()], pa.int32())

    lent = F.struct(F.arrow_udf(lend, "int")(F.col("doc_id")).alias("slice"), F.lit(True).alias("lent"))
    dealt = (placed.withColumn("places", F.array(own, lent)).select("doc_id", "text", F.explode("places").alias("place"))
             .where("place.slice is not null").select("place.slice", "place.lent", "doc_id", "text"))

    def read(batches):
        last = None
        for batch in batches:
            rows = []
            for where, is_lent, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                mark = signature(text)
                if last and last[0] == where:
                    rows.append(_compare(*last[1:], text, mark))
                last = None if is_lent else (where, doc_id, text, mark)
            yield pa.RecordBatch.from_pylist(rows, RESULT)

    out = (dealt.repartition(count, "slice").sortWithinPartitions("slice", "lent", F.desc("doc_id"), F.xxhash64("text"))
           .mapInArrow(read, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                             "edited_fingerprint string, near_edited double, near_next double"))
    return out.withColumn("doc_id", F.when(F.col("doc_id") != -(1 << 63), F.col("doc_id")))


RESULT = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def _compare(doc_id: int, text: str, mark: np.ndarray, following: str, next_mark: np.ndarray) -> dict:
    third = len(text) // 3
    edited = text[:len(text) - third] + following[:third]
    edited_mark = signature(edited)
    return {"doc_id": doc_id, "n_chars": len(text), "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
            "fingerprint": mark.tobytes().hex(), "edited_fingerprint": edited_mark.tobytes().hex(),
            "near_edited": likeness(mark, edited_mark), "near_next": likeness(mark, next_mark)}


def similar_documents(docs: DataFrame) -> DataFrame:
    """Verified links (doc_id, like_id, similarity) from documents to earlier ones with similar shingles.

    Documents that agree in a band of their signatures meet.  Each is compared
    with the earliest of them first, so a large group of copies gives one link
    per document and band instead of all pairs.  Then those that links don't
    connect yet are compared with each other: similar documents that meet are
    always connected, directly or by way of others.  Equal texts count as one,
    named by their smallest id.
    """
    ship_package(docs.sparkSession)
    checkpoint_dir(docs.sparkSession)
    texts = (docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    first = texts.groupBy(F.xxhash64("text").alias("_same"), F.sha2("text", 256).alias("_digest")).agg(F.min("doc_id").alias("doc_id"))
    once = texts.join(first.select("doc_id"), "doc_id", "left_semi")

    def banded(values: pa.Array) -> pa.Array:
        return pa.array([signature(t.as_py()).reshape(-1, ROWS).view(np.uint8).tolist() for t in values], pa.list_(pa.list_(pa.int64())))

    bands = once.select("doc_id", F.posexplode(F.arrow_udf(banded, "array<array<bigint>>")(F.col("text"))).alias("band", "value"))
    keyed = bands.select("doc_id", "band", F.xxhash64("value").alias("value")).checkpoint()
    early = keyed.groupBy("band", "value").agg(F.min("doc_id").alias("like_id"))
    pairs = keyed.join(early, ["band", "value"]).where("like_id < doc_id").select("doc_id", "like_id").distinct()

    def jaccard(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b, strict=True):
            x, y = shingle_hashes(x.as_py()), shingle_hashes(y.as_py())
            common = len(np.intersect1d(x, y, assume_unique=True))
            out.append(common / (len(x) + len(y) - common))
        return pa.array(out, pa.float64())

    def verified(pairs: DataFrame) -> DataFrame:
        both = pairs.join(once, "doc_id").join(once.select(F.col("doc_id").alias("like_id"), F.col("text").alias("other")), "like_id")
        return (both.select("doc_id", "like_id", F.arrow_udf(jaccard, "double")(F.col("text"), F.col("other")).alias("similarity"))
                .where(F.col("similarity") >= SIMILARITY))

    links = verified(pairs).checkpoint()
    groups = connected_components(links.select(F.col("doc_id").alias("a"), F.col("like_id").alias("b")))
    placed = (keyed.join(groups.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    apart = (placed.groupBy("band", "value")
             .agg(F.min("component").alias("least"), F.max("component").alias("most"), F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
             .where("least < most").select("band", "value", "blocks"))
    still_apart = placed.join(apart, ["band", "value"]).checkpoint()
    some = still_apart.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks"))).drop("blocks")
    others = still_apart.select("band", "value", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("block"),
                                F.col("doc_id").alias("like_id"), F.col("component").alias("like_component"))
    rest = (some.join(others, ["band", "value", "block"]).where("like_id < doc_id and component != like_component")
            .select("doc_id", "like_id").distinct())
    return links.union(verified(rest))
