"""Corpus jobs: each takes a session and the folder of the tables, and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from dbpulse.llm import (bpe, chat, decontaminate, html_text, language, lexical_search, license_scan, line_dedup, minhash,
                         quality, secret_scan, simhash)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.page_texts(_table(spark, folder, "pages"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly equal three-word SimHash fingerprints."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, max_bits=2)


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in every document."""
    return license_scan.license_report(_table(spark, folder, "documents"))


def encoding_report(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document; the tokenizer folder is TOKENIZER_DIR."""
    tokenizer = bpe.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return bpe.encoding_report(_table(spark, folder, "documents"), tokenizer)


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return language.language_report(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontaminate.benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def fingerprint_report(spark: SparkSession, folder: str) -> DataFrame:
    """MinHash fingerprints of every document, an edited copy and their likeness."""
    return minhash.fingerprint_report(_table(spark, folder, "documents"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without lines that repeat earlier ones."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents"))


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation that is no snapshot of a longer one, as one text."""
    return chat.render_conversations(_table(spark, folder, "conversations"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return secret_scan.secret_report(_table(spark, folder, "documents"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return quality.quality_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that share most with each benchmark item."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Verified links between documents with similar shingles."""
    return minhash.similar_documents(_table(spark, folder, "documents"))
