"""Prepare a document corpus for language-model training.

Five stages, each written as Parquet and read again before the next: documents
in no known language go, repeated lines go, one document of each group of
near-duplicates stays, documents with benchmark passages go, and what remains
is encoded to token ids.  Every stage but the last returns the columns of the
documents it got.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dbpulse.llm import bpe, decontaminate, language, line_dedup, simhash
from dbpulse.session import fresh_output_dir, stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; the model learns from their own labels."""
    model = language.fit_languages(docs.select("doc_id", "text", "lang"))
    found = language.predict_languages(docs.select(F.struct("*").alias("doc"), "text"), model)
    return found.where(~F.col("rejected")).select("doc.*")


def with_own_ids(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What a stage that tells documents apart by doc_id makes of them, also where ids repeat.

    Then rows with the same id and text count once, and different texts under
    one id get numbers of their own for the stage, in the order of the ids.
    """
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return stage(docs)
    path = fresh_output_dir(docs.sparkSession, "numbered-documents")
    (docs.dropDuplicates(["doc_id", "text"]).orderBy("doc_id", F.xxhash64("text"))
     .withColumn("_number", F.monotonically_increasing_id()).write.parquet(path))
    numbered = (docs.sparkSession.read.parquet(path).withColumnRenamed("doc_id", "_doc_id")
                .withColumn("doc_id", F.when(F.col("_doc_id").isNotNull(), F.col("_number"))))
    return stage(numbered).withColumn("doc_id", F.col("_doc_id")).select(*docs.columns)


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones."""
    return with_own_ids(docs, line_dedup.remove_repeated_lines)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    def first_of_each(docs: DataFrame) -> DataFrame:
        groups = simhash.near_duplicates(docs.select("doc_id", "text"), shingle=3, max_bits=2)
        later = groups.where("component_id < doc_id").select("doc_id")
        return docs.join(later, "doc_id", "left_anti").select(*docs.columns)

    return with_own_ids(docs, first_of_each)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with its id, source and language."""
    tokenizer = bpe.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = tokenizer.encode(F.coalesce("text", F.lit("")))
    return docs.select("doc_id", "lang", "source", ids.alias("ids")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language", known_language),
    ("lines", distinct_lines),
    ("near-duplicates", distinct_documents),
    ("benchmark", decontaminated),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; the tables between them go to the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
