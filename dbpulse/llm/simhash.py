"""Near-duplicate documents by SimHash: fingerprints within a few bits of each other are linked.

Exactly equal fingerprints are one node.  Two different ones within the error
budget agree in most bytes, so every pair meets in a bucket of fingerprints
that share all bytes but a few; a bucket can't hold more fingerprints than the
free bits have values.  Within a bucket a binary trie is joined with itself:
pairs of nodes descend together, collect differing bits and end where the
budget is exceeded.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbpulse.llm.components import connected_components
from dbpulse.session import checkpoint_dir, ship_package

SEED = 42
#: Shingles counted at a time; bounds memory on very long texts.
PIECE = 1 << 16
#: Pairs of trie nodes that descend together at a time.
FRONT = 1 << 18


def simhash(text: str | None, shingle: int) -> int:
    """64-bit SimHash over word shingles, repeats included.

    Words are runs of anything but ASCII blanks, with A-Z in lower case.  Fewer
    words than a shingle count as one shingle; no word gives 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    parts = [words[i:] for i in range(shingle)] if len(words) >= shingle else [[b" ".join(words)]]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in zip(*parts, strict=False)), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), PIECE):
        piece = hashes[start:start + PIECE].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(piece, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """SimHash of a text column as bigint (the 64 bits read as a signed number); null counts as empty."""
    def hashes(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return F.arrow_udf(hashes, "bigint")(text)


def trie_self_join(prints: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of all pairs of distinct sorted fingerprints that differ in at most ``budget`` bits.

    The sorted array is a binary trie: a node is the range of fingerprints with
    the same leading bits.
    """
    differing = int(np.bitwise_or.reduce(prints ^ prints[0]))
    bits = [b for b in range(63, -1, -1) if differing >> b & 1]
    # ones[k][i]: fingerprints before i with bit k set; gives the border between a node's children.
    ones = [np.concatenate([[0], np.cumsum(prints >> np.uint64(b) & np.uint64(1), dtype=np.int64)]) for b in bits]
    whole = np.array([0]), np.array([len(prints)])
    waiting, found = [(0, *whole, *whole, np.array([0]))], []
    while waiting:
        depth, a0, a1, b0, b1, spent = waiting.pop()
        if depth == len(bits):
            found.append((a0, b0))
            continue
        count = ones[depth]
        a, b = a1 - (count[a1] - count[a0]), b1 - (count[b1] - count[b0])
        twin = a0 == b0
        pairs = [np.concatenate(x) for x in zip(
            (a0, a, b0, b, spent), (a, a1, b, b1, spent), (a0, a, b, b1, spent + 1),
            tuple(x[~twin] for x in (a, a1, b0, b, spent + 1)), strict=True)]
        a0, a1, b0, b1, spent = pairs
        alive = (a0 < a1) & (b0 < b1) & (spent <= budget) & ~((a0 == b0) & (a1 - a0 == 1))
        pairs = [x[alive] for x in pairs]
        waiting += [(depth + 1, *(x[i:i + FRONT] for x in pairs)) for i in range(0, len(pairs[0]), FRONT)]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


def _spanning_links(prints: np.ndarray, nodes: np.ndarray, budget: int) -> list[dict]:
    """Links that tie together what the bucket's pairs tie together, at most one for each fingerprint."""
    order = np.argsort(prints)
    root = np.arange(len(prints))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    links = []
    for i, j in zip(*trie_self_join(prints[order], budget), strict=True):
        if (x := find(i)) != (y := find(j)):
            root[max(x, y)] = min(x, y)
            links.append({"a": int(nodes[order[i]]), "b": int(nodes[order[j]])})
    return links


def near_links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between ``node``s whose distinct ``fingerprint``s are connected by steps of at most ``max_bits`` bits."""
    ship_package(nodes.sparkSession)
    free = [sum(0xFF << 8 * b for b in some) for some in itertools.combinations(range(8), max_bits)]
    masks = np.array([~m & (1 << 64) - 1 for m in free], np.uint64).view(np.int64).tolist()
    buckets = (
        nodes.select("node", "fingerprint", F.posexplode(F.array(*map(F.lit, masks))).alias("block", "mask"))
        .groupBy("block", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared"))
        .agg(F.collect_list(F.struct("fingerprint", "node")).alias("members"))
        .where(F.size("members") > 1)
    )
    kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))

    def join(prints: pa.Array, ids: pa.Array) -> pa.Array:
        return pa.array([_spanning_links(np.array(p.as_py()).view(np.uint64), np.array(n.as_py()), max_bits)
                         for p, n in zip(prints, ids, strict=True)], kind)

    links = F.arrow_udf(join, "array<struct<a:bigint,b:bigint>>")(F.col("members.fingerprint"), F.col("members.node"))
    return buckets.select(F.explode(links).alias("link")).select("link.a", "link.b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hexadecimal digits) and component_id.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; component_id is the smallest doc_id reachable over links, a document
    without any is its own.  Texts without words have fingerprint 0 and are
    linked like any other.  Rows without doc_id have no component unless an
    equal fingerprint with an id gives them one.
    """
    ship_package(docs.sparkSession)
    checkpoint_dir(docs.sparkSession)
    prints = docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null")
    groups = connected_components(near_links(nodes, max_bits))
    named = nodes.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
