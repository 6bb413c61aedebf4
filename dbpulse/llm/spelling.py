"""Group spelling variants: words of a corpus that differ by one inserted, deleted or replaced letter.

The permuterm way: a word is marked with an end sign and rotated in every
way.  A rotation that starts behind a letter ends with it, so what stands
before that letter is a key that skips it.  Two words that differ in one
letter share such a key; a word with a letter more shares it with a whole
rotation of the word without it.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbpulse.session import fresh_output_dir

LETTERS = r"[A-Za-zÀ-ÿ]+"
END = "$"
#: Forms get so much more frequent at each step that a chain of more steps than this doubling covers can't be.
DOUBLINGS = 5


def word_counts(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n) of the frequent words of all texts; only A to Z count as the same in either case."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _rotations(words: DataFrame) -> DataFrame:
    """(key, word, n, whole, first): every rotation of the marked words, with and without its last letter.

    ``first`` says that the skipped letter doesn't follow its like: of equal
    letters in a row, skipping any gives the same shorter word.
    """
    length, twice = F.length("word"), F.concat("word", F.lit(END), "word", F.lit(END))

    def letter(place: Column) -> Column:
        return F.substring(F.col("word"), place + 1, F.lit(1))

    skipping = F.transform(F.sequence(F.lit(0), length - 1), lambda i: F.struct(
        F.substring(twice, i + 2, length).alias("key"), F.lit(False).alias("whole"),
        ((i == 0) | (letter(i) != letter(i - 1))).alias("first")))
    whole = F.transform(F.sequence(F.lit(0), length), lambda i: F.struct(
        F.substring(twice, i + 1, length + 1).alias("key"), F.lit(True).alias("whole"), F.lit(True).alias("first")))
    return words.select("word", "n", F.explode(F.concat(skipping, whole)).alias("r")).select("r.*", "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, best) for each key that a word shares: how many near words stand there, and the most frequent one.

    A key's words differ in one letter, so there are no more of them than
    letters, whatever the size of the corpus.  Each pair of words meets once.
    """
    met = (_rotations(words).groupBy("key").agg(F.collect_list(F.struct("word", "n", "whole", "first")).alias("met"))
           .where(F.size("met") > 1))

    def others(one: Column) -> Column:
        return F.filter("met", lambda other: F.when(one["whole"], other["first"]).when(other["whole"], one["first"]).otherwise(True)
                        & (other["word"] != one["word"]))

    found = met.select(F.explode(F.transform("met", lambda one: F.struct(
        one["word"].alias("word"), F.transform(others(one), lambda o: F.struct((-o["n"]).alias("less"), o["word"].alias("word"))).alias("others"))))
        .alias("f")).where(F.size("f.others") > 0)
    return found.select("f.word", F.size("f.others").alias("near"), F.array_min("f.others").alias("best"))


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """Every frequent word of the texts with the more frequent word that it is probably a variant of.

    Columns: word; form, its near word of largest count if that is at least
    ``times`` its own, of equal counts the first in code-point order; root, the
    last word that forms lead to; n, n_near and form_n.  Null texts have no words.
    """
    spark = docs.sparkSession
    path = fresh_output_dir(spark, "words")
    word_counts(docs, min_length, min_count).write.parquet(path)
    words = spark.read.parquet(path)
    alone = words.select("word", F.lit(0).alias("near"), F.lit(None).cast("struct<less:bigint,word:string>").alias("best"), "n")
    near = (near_words(words).withColumn("n", F.lit(None).cast("bigint")).unionByName(alone)
            .groupBy("word").agg(F.max("n").alias("n"), F.sum("near").alias("n_near"), F.min("best").alias("best")))
    leads = -F.col("best.less") >= times * F.col("n")
    path = fresh_output_dir(spark, "word-forms")
    near.select("word", F.when(leads, F.col("best.word")).alias("form"), "n", "n_near",
                F.when(leads, -F.col("best.less")).alias("form_n")).write.parquet(path)
    forms = spark.read.parquet(path)
    roots = _last_forms(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return (forms.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def _last_forms(steps: DataFrame) -> DataFrame:
    """(word, root) with the root's own root in its place, until no root has one; every round doubles the steps."""
    spark = steps.sparkSession
    for _ in range(DOUBLINGS):
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        path = fresh_output_dir(spark, "word-roots")
        steps.join(onward, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"),
                                                  F.col("beyond").isNotNull().alias("moved")).write.parquet(path)
        further = spark.read.parquet(path)
        steps = further.select("word", "root")
        if further.where("moved").isEmpty():
            break
    return steps
