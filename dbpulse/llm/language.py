"""Predict the language of texts: nearest of several centroids per language.

A text is the normalised TF-IDF vector of its character 1- to 3-grams, hashed
into a fixed number of places.  Training clusters each language's sample into a
few centroids; a text takes the language of the centroid with the greatest
cosine, and is rejected when it is farther away than training texts of that
centroid are when cut to its length.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dbpulse.session import ship_package

UNKNOWN = "und"
PLACES = 4096
#: A text is read in pieces of this many characters, which bounds memory; the counts cover the whole text.
PIECE = 1 << 20
NO_LETTERS = re.compile(r"[\W\d_]+")
#: Lengths are told apart by powers of two; a limit is taken from so many excerpts at least.
LENGTHS, ENOUGH = 64, 20
#: Characters of the excerpts that show how near short texts are.
EXCERPTS = [int(2 ** (k / 2)) for k in range(4, 29)]


def ngram_counts(text: str) -> np.ndarray:
    """How often each hashed 1-, 2- and 3-gram of the lower-case words occurs; signs and digits are word breaks."""
    counts = np.zeros(PLACES)
    for start in range(0, len(text), PIECE):
        words = NO_LETTERS.sub(" ", text[max(0, start - 2):start + PIECE].lower())
        codes = np.frombuffer(words.encode("utf-32-le", "replace"), np.uint32)
        grams, new = codes.astype(np.uint64), 2 if start else 0
        for n in (1, 2, 3):
            if n > 1:
                grams = grams[:-1] * np.uint64(0x9E3779B1) + codes[n - 1:] if len(grams) > 1 else grams[:0]
            fresh = grams[max(0, new - n + 1):]
            places = (fresh + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(52)
            counts += np.bincount(places.astype(np.int64), minlength=PLACES)
    return counts


@dataclass
class LanguageModel:
    """Centroids (one row each, length 1), their languages, the inverse document frequencies and the least cosines.

    ``least`` has a row for each centroid and a column for each power of two of
    a text's n-grams: below that cosine a text is in no learned language.
    """

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    least: np.ndarray

    def vector(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts) * self.idf
        return weighted / max(float(np.linalg.norm(weighted)), 1e-12)

    def nearest(self, text: str) -> tuple[str, float, bool]:
        """Language of the nearest centroid, the cosine with it, and whether it is too far."""
        counts = ngram_counts(text)
        likeness = self.centroids @ self.vector(counts)
        best = int(likeness.argmax())
        return self.languages[best], float(min(1.0, max(0.0, likeness[best]))), bool(likeness[best] < self.least[best, _length(counts)])

    def excerpts(self, lang: str, text: str) -> list[tuple[int, int, float]]:
        """(centroid, length, cosine) of the text and its beginnings with the nearest centroid of their language."""
        own = np.array([i for i, known in enumerate(self.languages) if known == lang])
        found = []
        for said in [text[:n] for n in EXCERPTS if n < len(text)] + [text]:
            if not NO_LETTERS.fullmatch(said):
                counts = ngram_counts(said)
                likeness = self.centroids[own] @ self.vector(counts)
                found.append((int(own[likeness.argmax()]), _length(counts), float(likeness.max())))
        return found


def _length(counts: np.ndarray) -> int:
    return min(LENGTHS - 1, int(counts.sum()).bit_length())


def _cluster(vectors: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means; starts from vectors far from each other, so it needs no random numbers."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.vstack([vectors[nearest == i].sum(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


def fit_languages(labelled: DataFrame, rows_per_language: int = 500, centroids: int = 3, slack: float = 1.25) -> LanguageModel:
    """Fit on (doc_id, text, lang); rows without a language, text or letter teach nothing.

    At most ``rows_per_language`` texts of each language are used, those with
    the smallest hash of their id; only their n-gram counts reach the caller.
    Rejected later are texts whose cosine with their centroid, times ``slack``,
    is below that of 99 in a hundred training excerpts of their length.
    """
    ship_package(labelled.sparkSession)
    place = F.xxhash64("doc_id")  # random but fixed order of the documents
    order = Window.partitionBy("lang").orderBy(place, "doc_id")
    named = labelled.where("lang is not null")
    usable = named.where(F.col("text").rlike(r"\p{L}"))
    # The first places hold a little more than the sample, so a frequent language isn't sorted as a whole.
    # Broadcast are one number a language and the sample's ids, both smaller than the model made from them.
    share = named.groupBy("lang").agg((1.5 * rows_per_language / F.count(F.lit(1))).alias("share"))
    ids = (usable.select("doc_id", "lang").join(F.broadcast(share), "lang").where(place / 2.0 ** 64 + 0.5 <= F.col("share"))
           .withColumn("n", F.row_number().over(order)).where(F.col("n") <= rows_per_language).select("doc_id"))
    sample = usable.join(F.broadcast(ids), "doc_id", "left_semi").select("doc_id", "lang", _counts(F.col("text")).alias("counts")).toPandas()
    sample = sample.sort_values("lang", kind="stable")
    if sample.empty:
        return LanguageModel([UNKNOWN], np.zeros((1, PLACES)), np.ones(PLACES), np.zeros((1, LENGTHS)))
    counts = np.vstack([np.frombuffer(c, np.float32) for c in sample["counts"]]).astype(float)
    model = LanguageModel([], np.zeros((0, PLACES)), np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 0.1, np.zeros((0, LENGTHS)))
    vectors = np.vstack([model.vector(c) for c in counts])
    groups = {lang: _cluster(vectors[(sample["lang"] == lang).to_numpy()], centroids) for lang in sample["lang"].unique()}
    model.centroids = np.vstack(list(groups.values()))
    model.languages = [lang for lang, rows in groups.items() for _ in rows]
    chosen = labelled.sparkSession.createDataFrame([(i,) for i in sample["doc_id"].unique().tolist()], labelled.select("doc_id").schema)
    model.least = _least_cosines(usable.join(F.broadcast(chosen), "doc_id", "left_semi"), model) / slack
    return model


def _least_cosines(sample: DataFrame, model: LanguageModel) -> np.ndarray:
    """For each centroid and length the cosine that one excerpt in a hundred of (lang, text) stays below.

    A centroid with few excerpts of a length takes those of its whole language;
    if they are few too, the limit of the next shorter length holds.
    """
    shared = sample.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("centroid", pa.int32()), ("length", pa.int32()), ("cosine", pa.float64())]))

    def rate(langs: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("centroid", "length", "cosine"), e, strict=True)) for e in shared.value.excerpts(lang.as_py(), text.as_py())]
                         for lang, text in zip(langs, texts, strict=True)], kind)

    rated = F.arrow_udf(rate, "array<struct<centroid:int,length:int,cosine:double>>")(F.col("lang"), F.col("text"))
    found = sample.select(F.explode(rated).alias("e")).select("e.*").toPandas()
    languages = np.array(model.languages)
    spoken = languages[found["centroid"].to_numpy(np.int64)]
    least = np.zeros((len(languages), LENGTHS))
    for i, lang in enumerate(languages):
        for length in range(1, LENGTHS):
            here = found["length"] == length
            own = found["cosine"][here & (found["centroid"] == i)]
            near = own if len(own) >= ENOUGH else found["cosine"][here & (spoken == lang)]
            least[i, length] = np.quantile(near, 0.01) if len(near) >= ENOUGH else least[i, length - 1]
    return least


def _counts(text: Column) -> Column:
    return F.arrow_udf(lambda texts: pa.array([ngram_counts(t.as_py()).astype(np.float32).tobytes() for t in texts],
                                              pa.binary()), "binary")(text)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score (cosine with the nearest centroid) and rejected; rows and other columns stay.

    A text that is null or has no letter is ``und`` with score 0 and rejected.
    Any other gets a learned language; it is rejected if it is far from it for a text of its length.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("far", pa.bool_())])

    def predict(texts: pa.Array) -> pa.Array:
        found = [shared.value.nearest(t.as_py()) if t.is_valid else (None, 0.0, True) for t in texts]
        return pa.array([{"lang": lang, "score": score, "far": far} for lang, score, far in found], kind)

    nearest = F.arrow_udf(predict, StructType().add("lang", "string").add("score", "double").add("far", "boolean"))
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (
        docs.withColumn("_near", nearest(F.when(readable, F.col("text"))))
        .withColumn("lang_pred", F.coalesce("_near.lang", F.lit(UNKNOWN)))
        .withColumn("score", F.coalesce("_near.score", F.lit(0.0)))
        .withColumn("rejected", F.coalesce("_near.far", F.lit(True)))
        .drop("_near")
    )


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, by the checksum of their id, that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_report(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents outside the held-out quarter, then predict all of them.

    One row per document: doc_id, held_out, lang_pred, score, rejected.
    """
    model = fit_languages(docs.select("doc_id", "text", "lang").where(~held_out(F.col("doc_id"))))
    out = predict_languages(docs.select("doc_id", "text"), model)
    return out.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
