"""The quality classifier learns what its labels mark, also on texts it never saw."""

from __future__ import annotations

import pytest

from dbpulse.llm import quality

#: Invented texts: fine sentences, and the same words shouted, repeated or cut up.
WORDS = "the river runs down from high hills past old towns where many people live and work".split()


def _sentence(i):
    return " ".join(WORDS[(i * k + k * k) % len(WORDS)] for k in range(3, 20)) + "."


@pytest.fixture(scope="module")
def tables(spark):
    good = [(i, _sentence(i), 1) for i in range(300)]
    bad = [(1000 + i, [_sentence(i).upper().replace(" ", "!! "), " ".join(w + " " + w for w in _sentence(i).split()),
                       _sentence(i).replace(" ", " | ")][i % 3], 0) for i in range(150)]
    docs = spark.createDataFrame([row[:2] + ("x",) for row in good + bad], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, q, q) for i, _, q in good + bad], "doc_id long, quality int, score int")
    return docs, labels


def test_held_out_documents_get_the_right_label(tables):
    docs, labels = tables
    found = {r.doc_id: r for r in quality.quality_report(docs, labels).collect()}
    assert len(found) == docs.count()
    unseen = [r for r in found.values() if r.held_out]
    assert len(unseen) > 50 and all(0 <= r.score <= 1 and r.predicted == (r.score >= quality.GOOD) for r in found.values())
    assert sum(r.predicted == (r.doc_id < 1000) for r in unseen) >= 0.97 * len(unseen)


def test_odd_rows_get_a_score_and_labels_of_held_out_rows_change_nothing(spark, tables):
    docs, labels = tables
    odd = spark.createDataFrame([(None, None, "x"), (5000, "", "x"), (5000, "", "x"), (5001, "a " * 700_000, "x")], docs.schema)
    turned = labels.withColumn("quality", quality.F.when(quality.held_out(quality.F.col("doc_id")), 1 - quality.F.col("quality")).otherwise(quality.F.col("quality")))
    empty = spark.createDataFrame([], docs.schema)
    first, second = (sorted(map(str, quality.quality_report(docs.unionByName(odd), said).collect())) for said in (labels, turned))
    assert first == second and len(first) == docs.count() + 4
    assert quality.quality_report(empty, labels).count() == 0
    assert {r.score for r in quality.quality_report(odd, labels.limit(0)).collect()} == {0.5}
