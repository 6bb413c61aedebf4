"""Best-first search in the impact grid, against scoring every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from dbpulse.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def plain_ranking(docs, items, size=10):
    counts = [(i, c) for i, text in docs if (c := Counter(TERM.findall((text or "").translate(LOWER))))]
    words, holding = sum(c.total() for _, c in counts), Counter(t for _, c in counts for t in c)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            length = 10 + 90 * c.total() * len(counts) // words
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holding[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * length))
                        for t in set(TERM.findall((text or "").translate(LOWER))) if t in c)
            if score > 0:
                scores.append((-score, math.inf if doc_id is None else doc_id))
        found += [(item_id, rank, None if i == math.inf else i, -score) for rank, (score, i) in enumerate(sorted(scores)[:size], 1)]
    return found


def test_ranking_equals_plain_scoring(spark):
    random = np.random.default_rng(3)
    words = [f"w{i}" for i in range(60)] + ["Über", "über", "ÜBER", "x²", "A", "a"]
    docs = [(i, " ".join(random.choice(words, random.geometric(0.1)) if i % 7 else ["w1", "w2", "w3"])) for i in range(400)]
    docs += [(None, "w1 w2"), (900, None), (901, ""), (902, "-- !"), (903, "w1 w2 w3"), (903, "w1 w2 w3"), (904, "w5 " * 400_000)]
    items = [(1, "w1, w2; W3"), (2, "Über a-x²"), (3, None), (4, "nowhere"), (5, " ".join(words)), (6, "w5")]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, rank int").repartition(3)
    benchmark = spark.createDataFrame([(i, t, 1) for i, t in items] + [(None, "w1", 1)], "item_id long, text string, score int")
    got = [tuple(r) for r in lexical_search.search(table, benchmark).orderBy("item_id", "rank").collect()]
    assert got == plain_ranking(docs, items)
    assert lexical_search.search(table.limit(0), benchmark).count() == lexical_search.search(table, benchmark.limit(0)).count() == 0


def test_grid_finds_the_greatest_sums_of_sparse_cells():
    random = np.random.default_rng(4)
    cells = np.unique(random.integers(0, 97, (700, 2)), axis=0)
    impacts = random.integers(1, 1000, len(cells))
    grid, wanted = lexical_search.ImpactGrid(cells[:, 0], cells[:, 1], impacts, 97), np.arange(0, 97, 5)
    sums = np.bincount(cells[:, 1], np.isin(cells[:, 0], wanted) * impacts, 97).astype(int)
    top = lexical_search.Top(7)
    top.names = np.arange(97)
    grid.search(wanted, top)
    assert list(zip(-top.scores, top.ids, strict=True)) == sorted(zip(-sums, range(97), strict=True))[:7]
