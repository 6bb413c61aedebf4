"""Score texts for quality: supervised embeddings of words and of parts of words.

Every word, every pair of neighbouring words and every run of three or four
bytes of a word is hashed to one of a fixed number of places, each with a
learned vector.  A document is the average
of its vectors; a softmax over the labels turns it into a score.  Training is
stochastic gradient descent over a bounded sample of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbpulse.llm.words import words_by_line
from dbpulse.session import ship_package

PLACES = 1 << 16
#: A text is read in pieces of this many characters, which bounds memory; a word across a border counts as two.
PIECE = 1 << 20
GRAMS = (3, 4)
BLANKS = bytes.maketrans(b"\t\n\v\f\r", b"     ")
#: A document counts as good from this score on: one that is probably fine stays.
GOOD = 0.3
_MIX = np.uint64(0x9E3779B97F4A7C15)


def places(piece: str) -> np.ndarray:
    """Place of every word, whatever its case, of every pair of neighbours, and of every n-gram, blanks around the word included.

    A pair is the difference of its hashes, so all words said twice in a row share a place.
    """
    data = np.frombuffer(f" {piece} ".encode("utf-8", "replace").translate(BLANKS), np.uint8)
    inside, grams = data != 32, data.astype(np.uint64)
    words = words_by_line(piece)[1]
    found = [words, np.diff(words) + np.uint64(2)]
    for n in range(2, GRAMS[-1] + 1):
        grams = grams[:-1] << np.uint64(8) | data[n - 1:]
        if n in GRAMS:
            within = np.logical_and.reduce([inside[k:len(grams) + k] for k in range(1, n - 1)])
            found.append(grams[within] + np.uint64(n))
    return (np.concatenate(found) * _MIX >> np.uint64(48)).astype(np.int64)


def shares(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The places of a whole text and the share of its words and n-grams at each."""
    counts = np.zeros(PLACES)
    for start in range(0, len(text or ""), PIECE):
        counts += np.bincount(places(text[start:start + PIECE]), minlength=PLACES)
    used = np.flatnonzero(counts)
    return used, counts[used] / max(counts.sum(), 1)


@dataclass
class QualityModel:
    """What each place adds to the log-odds of a good text, and the log-odds of an empty one.

    The output is linear in the averaged vectors, so after training one number
    a place says the same as its vector.
    """

    effects: np.ndarray
    offset: float

    def score(self, text: str | None) -> float:
        found = [self.effects[places(text[start:start + PIECE])] for start in range(0, len(text or ""), PIECE)]
        mean = sum(effects.sum() for effects in found) / max(sum(map(len, found)), 1)
        return float(1 / (1 + np.exp(-self.offset - mean)))


def train(samples: list[tuple[np.ndarray, np.ndarray, int]], dimensions: int = 8, epochs: int = 4, rate: float = 0.5) -> QualityModel:
    """Learn from (places, shares, label) by gradient descent, one document at a time."""
    random = np.random.default_rng(5)
    vectors = random.uniform(-1, 1, (PLACES, dimensions)) / dimensions
    output, offset = np.zeros((dimensions, 2)), np.zeros(2)
    for step, i in enumerate(np.concatenate([random.permutation(len(samples)) for _ in range(epochs)])):
        used, share, label = samples[i]
        speed = rate * (1 - step / (epochs * len(samples)))
        hidden = share @ vectors[used]
        odds = np.exp((z := hidden @ output + offset) - z.max())
        wrong = np.eye(2)[label] - odds / odds.sum()
        # A place's gradient is as small as its share; dividing by the largest lets frequent and rare ones learn alike.
        vectors[used] += speed * np.outer(share / share.max(initial=1e-9), output @ wrong)
        output += speed * np.outer(hidden, wrong)
        offset += speed * 0.1 * wrong
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]), float(offset[1] - offset[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 4000) -> QualityModel:
    """Fit on the texts of (doc_id, text) that (doc_id, quality) marks with 0 or 1.

    At most ``rows`` labelled documents are used, those with the smallest hash
    of their id; of several labels for one id the smaller holds.  Without any,
    every score is 0.5.
    """
    ship_package(docs.sparkSession)
    marked = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    kind = pa.struct([("places", pa.binary()), ("shares", pa.binary())])

    def read(texts: pa.Array) -> pa.Array:
        found = (shares(t.as_py()) for t in texts)
        return pa.array([{"places": used.astype(np.uint16).tobytes(), "shares": share.astype(np.float32).tobytes()} for used, share in found], kind)

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "label", F.arrow_udf(read, "struct<places:binary,shares:binary>")(F.col("text")).alias("read"))
    found = sample.select("doc_id", "label", "read.*").toPandas().sort_values("doc_id", kind="stable")
    return train([(np.frombuffer(used, np.uint16).astype(np.int64), np.frombuffer(share, np.float32).astype(float), label)
                  for used, share, label in zip(found["places"], found["shares"], found["label"], strict=True)])


def with_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add score, 0 to 1; the rows and their other columns stay.  Null texts count as empty."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    rate = F.arrow_udf(lambda texts: pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64()), "double")
    return docs.withColumn("score", rate(F.col("text")))


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, by the checksum of their id, whose labels training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from the labels outside the held-out fifth, then score every document.

    One row per document: doc_id, held_out, score, and predicted, which is 1 from a score of ``GOOD`` on.
    """
    model = fit_quality(docs, labels.where(~held_out(F.col("doc_id"))))
    return (with_scores(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")))
