"""Rank documents for queries by the words they share: best-first search in a compressed grid of terms and documents.

A range of documents is a square grid with a row for each query term and a
column for each document; a cell holds the term's impact on the document's
score.  The grid is cut into quarters again and again; quarters without an
impact are left out, and every other one knows the greatest impact inside.  A
query follows the rows of all its terms at once, the most promising range of
documents first, and stops when no range can beat the best documents found.
"""

from __future__ import annotations

import functools
import itertools
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dbpulse.session import fresh_output_dir, ship_package

#: ASCII letters and digits, and every character beyond ASCII.
TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
BETWEEN = re.compile(rb"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: Texts are read in pieces of about so many bytes, cut between terms.
PIECE = 1 << 20
#: Queries that are answered in one pass over the documents; more take further passes.
BLOCK = 2000
#: Documents of one grid, and ranges of documents that a search looks at in one step.
COLUMNS, STEP = 4096, 64
LAST = (1 << 63) - 1
FOUND = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])
COUNTED = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("times", pa.list_(pa.int32()))])


def term_counts(text: str | None) -> Counter:
    """How often each term occurs in the whole text, as bytes with A to Z in lower case."""
    data, counts, start = (text or "").encode("utf-8", "replace").translate(LOWER), Counter(), 0
    while start < len(data):
        cut = BETWEEN.search(data, start + PIECE)
        end = cut.start() if cut else len(data)
        counts.update(TERM.findall(data, start, end))
        start = end
    return counts


def _spread(numbers: np.ndarray) -> np.ndarray:
    """The numbers with a zero before each of their bits."""
    wide = numbers.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        wide = (wide | wide << np.uint64(shift)) & np.uint64(mask)
    return wide


class ImpactGrid:
    """Quarters of the grid as a tree: ``best`` has each node's greatest impact, ``quarters`` its four children.

    Node 0 stands for every quarter without an impact, its own quarters included.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray, side: int):
        self.depth = max(0, side - 1).bit_length()
        places = _spread(rows) << np.uint64(1) | _spread(columns)
        order = places.argsort()
        places, level = places[order], impacts[order]
        best, quarters, first = [np.zeros(1, np.int64), level], [np.zeros((1 + len(level), 4), np.int32)], 1
        for _ in range(self.depth):
            heads = np.flatnonzero(np.diff(places >> np.uint64(2), prepend=np.uint64(LAST)))
            children = np.zeros((len(heads), 4), np.int32)
            owner = np.repeat(np.arange(len(heads)), np.diff(heads, append=len(places)))
            children[owner, (places & np.uint64(3)).astype(np.int64)] = np.arange(first, first + len(places))
            first += len(places)
            places, level = places[heads] >> np.uint64(2), np.maximum.reduceat(level, heads)
            best.append(level)
            quarters.append(children)
        self.best, self.quarters = np.concatenate(best), np.concatenate(quarters)

    def search(self, rows: np.ndarray, top: Top) -> None:
        """Offer ``top`` every column whose impacts in these rows may add up to enough."""
        depth, start = np.array([self.depth]), np.zeros(1, np.int64)
        nodes = np.full((1, len(rows)), len(self.best) - 1)
        bounds = self.best[nodes].sum(axis=1)
        while len(bounds):
            if len(bounds) > STEP:
                order = np.argpartition(-bounds, STEP)
                now, later = order[:STEP], order[STEP:]
            else:
                now, later = np.arange(len(bounds)), np.zeros(0, np.int64)
            level = depth[now] - 1
            if self.depth == 0 or (level < 0).any():
                done = now[level < 0]
                top.offer(start[done], bounds[done])
                now, level = now[level >= 0], level[level >= 0]
            lower = (rows >> level[:, None] & 1) * 2
            halves = [self.quarters[nodes[now], lower + half] for half in (0, 1)]
            nodes = np.concatenate([nodes[later], *halves])
            depth = np.concatenate([depth[later], level, level])
            start = np.concatenate([start[later], start[now], start[now] + (1 << level)])
            bounds = np.concatenate([bounds[later], *(self.best[half].sum(axis=1) for half in halves)])
            keep = bounds >= max(1, top.least)
            nodes, depth, start, bounds = nodes[keep], depth[keep], start[keep], bounds[keep]


class Top:
    """The ``size`` best documents of a query so far: greatest score, then smallest id."""

    def __init__(self, size: int):
        self.size, self.least = size, 0
        self.ids, self.scores, self.names = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def offer(self, columns: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, self.names[columns]]), np.concatenate([self.scores, scores])
        order = np.lexsort((ids, -scores))[:self.size]
        self.ids, self.scores = ids[order], scores[order]
        self.least = int(self.scores[-1]) if len(order) == self.size else 0


def _items(benchmark: DataFrame) -> Iterator[dict[int, set[bytes]]]:
    """The items' terms in blocks; rows that share an item_id are one item."""
    rows = benchmark.where("item_id is not null").select("item_id", "text").orderBy("item_id").toLocalIterator()
    grouped = ((item_id, set().union(*(term_counts(row.text) for row in same))) for item_id, same in itertools.groupby(rows, key=lambda row: row.item_id))
    return map(dict, itertools.batched(grouped, BLOCK))


def _count_terms(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """Each document with a term: how many it has in all, and how often those of the queries occur."""
    shared = docs.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(terms)})

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                if counts := term_counts(text.as_py()):
                    found = sorted((wanted[term], counts[term]) for term in wanted.keys() & counts.keys())
                    rows.append({"doc_id": doc_id.as_py(), "n": counts.total(), "terms": [t for t, _ in found], "times": [k for _, k in found]})
            yield pa.RecordBatch.from_pylist(rows, COUNTED)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, times array<int>")


def _grids(batches: Iterable[pa.RecordBatch], weights: np.ndarray, documents: int, words: int) -> Iterator[tuple[ImpactGrid, np.ndarray]]:
    """The impact grid of every ``COLUMNS`` documents, and their ids."""
    for batch in batches:
        for start in range(0, len(batch), COLUMNS):
            ids, n, terms, times = batch.slice(start, COLUMNS).columns
            length = np.array([10 + 90 * k * documents // words for k in n.to_pylist()])
            columns = np.repeat(np.arange(len(length)), np.diff(terms.offsets))
            rows, often = terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
            impacts = weights[rows] * (1_000_000_000 * often // (1000 * often + 8 * length[columns]))
            some = impacts > 0
            if some.any():
                yield (ImpactGrid(rows[some], columns[some], impacts[some], max(len(weights), len(length))),
                       ids.fill_null(LAST).to_numpy())


def _best_documents(counted: DataFrame, items: dict[int, set[bytes]], terms: list[bytes], size: int) -> DataFrame:
    """(item_id, doc_id, score): the best documents of every partition for each item."""
    spark: SparkSession = counted.sparkSession
    total = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator())
    weights = np.array([math.floor(1000 * math.log((2 * total[0] + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(terms))], np.int64)
    number = {term: i for i, term in enumerate(terms)}
    shared = spark.sparkContext.broadcast(({item: np.array(sorted(number[t] for t in own)) for item, own in items.items()}, weights, *total))

    def rank(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weights, documents, words = shared.value
        best = {item: Top(size) for item, rows in wanted.items() if len(rows)}
        for grid, ids in _grids(batches, weights, documents, words):
            for item, top in best.items():
                top.names = ids
                grid.search(wanted[item], top)
        for item, top in best.items():
            ids = [None if i == LAST else i for i in top.ids.tolist()]
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.int64()), pa.array(ids, pa.int64()), pa.array(top.scores)], schema=FOUND)

    return counted.mapInArrow(rank, "item_id bigint, doc_id bigint, score bigint")


def search(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """item_id, rank, doc_id and score of each item's best documents with a score above 0.

    Equal scores rank by doc_id, documents without one last; repeated rows rank
    one by one.  Items without an id, a text or a term find nothing.  A term
    weighs more the fewer documents hold it, and counts for more the more often
    it occurs and the shorter the document is.
    """
    spark = docs.sparkSession
    ship_package(spark)
    found = []
    for items in _items(benchmark):
        terms = sorted(set().union(*items.values()))
        path = fresh_output_dir(spark, "term-counts")
        _count_terms(docs, terms).write.parquet(path)
        found.append(_best_documents(spark.read.parquet(path), items, terms, size))
    empty = spark.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    best = functools.reduce(DataFrame.unionByName, found or [empty])
    # Every partition sends a few documents an item; some tasks thin them out before one ranks the item.
    for keys in (["item_id", F.pmod(F.hash("doc_id"), F.lit(64))], ["item_id"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    return best.select("item_id", "rank", "doc_id", "score")
