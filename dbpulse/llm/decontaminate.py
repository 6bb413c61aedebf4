"""Find benchmark passages in documents.

A document holds an item if one of its windows, as long as the item, has a
weighted similarity of word shingles of at least the threshold.  Such a window
lacks few of the item's shingles, so it has one of any choice of one more than
those: only documents with a chosen shingle are looked at, and none is missed.
There all windows are compared at once.
"""

from __future__ import annotations

import functools
import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbpulse.llm.words import shingle_hashes, word_places
from dbpulse.session import ship_package

WORDS = re.compile(r"\w+").findall
SHINGLE, SIMILARITY = 5, 0.8
#: Benchmark items handled in one pass over the documents; larger benchmarks take several passes.
BLOCK = 10_000
#: Characters of short texts that are searched together.
TOGETHER = 1 << 16


def _shingles(words: list[str]) -> Counter:
    if len(words) < SHINGLE:
        return Counter([tuple(words)])
    return Counter(zip(*(words[i:] for i in range(SHINGLE)), strict=False))


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Common weight over joint weight; a shingle weighs as often as it occurs."""
    common = (a & b).total()
    return common / max(1, a.total() + b.total() - common)


def window_overlaps(shingles: np.ndarray, wanted: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """For each start the common weight of the next ``length`` shingles and an item's, given sorted with their counts.

    A shingle counts in the windows that reach it, unless they hold it as often
    as the item does before that place.
    """
    which = np.minimum(np.searchsorted(wanted, shingles), len(wanted) - 1)
    at = np.flatnonzero(wanted[which] == shingles)
    at = at[np.argsort(which[at], kind="stable")]
    which = which[at]
    earlier = np.arange(len(at)) - counts[which]
    full = (earlier >= 0) & (which[earlier] == which)
    since = np.maximum(np.where(full, at[earlier] + 1, 0), at - length + 1)
    n = len(shingles) + 1
    return (np.bincount(np.maximum(since, 0), minlength=n) - np.bincount(at + 1, minlength=n)).cumsum()[:-1]


class BenchmarkIndex:
    """Chosen shingles of benchmark items (item_id, text), those that the fewest items share."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items, by_size = [], {}
        for item_id, text in items:
            hashes = word_places((text or "").lower())[2]
            if len(hashes):
                size = min(SHINGLE, len(hashes))
                shingles = shingle_hashes(hashes, size)
                by_size.setdefault(size, []).append((len(self.items), shingles))
                self.items.append((item_id, len(hashes), _shingles(WORDS(text.lower())), *np.unique(shingles, return_counts=True)))
        #: For each shingle size the chosen shingles, sorted, their items, and a table of their last bits.
        self.tables = {}
        for size, found in by_size.items():
            known, shared = np.unique(np.concatenate([self.items[item][3] for item, _ in found]), return_counts=True)
            chosen, owners = [], []
            for item, shingles in found:
                lacking = len(shingles) - math.ceil(len(shingles) * SIMILARITY - 1e-9)
                rarest = np.argsort(shared[np.searchsorted(known, shingles)], kind="stable")[:lacking + 1]
                chosen.append(np.unique(shingles[rarest]))
                owners.append(np.full(len(chosen[-1]), item))
            values, of = np.concatenate(chosen), np.concatenate(owners)
            order = np.argsort(values, kind="stable")
            table = np.zeros(1 << max(16, (16 * len(values)).bit_length()), bool)
            table[(values & np.uint64(len(table) - 1)).astype(np.int64)] = True
            self.tables[size] = values[order], of[order], table

    def candidates(self, shingles: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Places of chosen shingles and the items they are from."""
        values, of, table = self.tables[size]
        places = np.flatnonzero(table.take((shingles & np.uint64(len(table) - 1)).astype(np.int64)))
        first = np.searchsorted(values, shingles[places])
        many = np.searchsorted(values, shingles[places], side="right") - first
        within = np.arange(many.sum()) - np.repeat(many.cumsum() - many, many)
        return np.repeat(places, many), of[np.repeat(first, many) + within]

    def find(self, texts: list[str]) -> list[dict[int, tuple[float, int]]]:
        """For each text item_id -> (similarity, first word) of the best place of each item; texts are searched as one."""
        best: list[dict[int, tuple[float, int]]] = [{} for _ in texts]
        lowered = [text.lower() for text in texts]
        joined = "\n".join(lowered)
        starts, ends, hashes = word_places(joined)
        borders = np.searchsorted(starts, np.cumsum([0] + [len(text) + 1 for text in lowered]))
        for size in self.tables:
            shingles = shingle_hashes(hashes, size)
            places, items = self.candidates(shingles, size)
            owners = np.searchsorted(borders, places, side="right") - 1
            inside = places + size <= borders[owners + 1]
            places, items, owners = places[inside], items[inside], owners[inside]
            order = np.lexsort((places, items, owners))
            places, items, owners = places[order], items[order], owners[order]
            heads = np.flatnonzero((np.diff(items, prepend=-1) != 0) | (np.diff(owners, prepend=-1) != 0))
            for head, tail in itertools.pairwise([*heads.tolist(), len(places)]):
                item_id, length, weights, wanted, counts = self.items[items[head]]
                owner, count = int(owners[head]), length - size + 1
                end = int(borders[owner + 1]) - size + 1
                begin = max(int(borders[owner]), int(places[head]) - count + 1)
                common = window_overlaps(shingles[begin:min(end, int(places[tail - 1]) + count)], wanted, counts, count)
                likeness = common / (count + np.minimum(count, end - begin - np.arange(len(common))) - common)
                first = begin + int(likeness.argmax())
                if likeness[first - begin] < SIMILARITY:
                    continue
                last = min(first + length, int(borders[owner + 1])) - 1
                verified = weighted_similarity(weights, _shingles(WORDS(joined[starts[first]:ends[last]])))
                if verified >= SIMILARITY and verified > best[owner].get(item_id, (0.0, 0))[0]:
                    best[owner][item_id] = verified, first - int(borders[owner])
        return best


def _together(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in groups of about ``TOGETHER`` characters; null counts as empty."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= TOGETHER:
            yield group
            group, size = [], 0
    if group:
        yield group


@functools.lru_cache(maxsize=2)
def _index(items: tuple) -> BenchmarkIndex:
    return BenchmarkIndex(list(items))


def _leaks(docs: DataFrame, items: tuple) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(items)
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64())]))

    def search(texts: pa.Array) -> pa.Array:
        index = _index(shared.value)
        found = (leaks for together in _together(texts) for leaks in index.find(together))
        return pa.array([[{"item_id": i, "similarity": s, "first_word": w} for i, (s, w) in sorted(leaks.items())] for leaks in found], kind)

    return F.arrow_udf(search, "array<struct<item_id:bigint,similarity:double,first_word:bigint>>")(F.col("text"))


def _blocks(benchmark: DataFrame):
    rows = benchmark.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    return itertools.batched((tuple(row) for row in rows.toLocalIterator()), BLOCK)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, similarity and first_word of each benchmark item found in a document.

    Words are compared in lower case without signs.  Null and empty texts hold
    nothing; an item whose text is null or has no word is never found.
    """
    ship_package(docs.sparkSession)
    empty = docs.select("doc_id", F.lit(0).cast("bigint").alias("item_id"), F.lit(0.0).alias("similarity"),
                        F.lit(0).cast("bigint").alias("first_word")).limit(0)
    found = [docs.select("doc_id", F.explode(_leaks(docs, items)).alias("leak")).select("doc_id", "leak.*")
             for items in _blocks(benchmark)]
    return functools.reduce(DataFrame.unionByName, found or [empty])


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, as they are."""
    ship_package(docs.sparkSession)
    for items in _blocks(benchmark):
        docs = docs.where(F.size(_leaks(docs, items)) == 0)
    return docs
