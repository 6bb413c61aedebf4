"""Remove lines that repeat an earlier line of the corpus, exactly or nearly.

Exact set-similarity join, in column expressions and joins only.  A line is the
set of its word shingles.  Two lines with a Jaccard similarity of at least the
threshold must share a shingle among the first few of both, in any order that
holds for the whole corpus (prefix filter), and have similar sizes (length
filter); what passes is verified on the whole sets.

Shingles are ordered by their first word, long words first: these are mostly
rare, and no count over the corpus is needed.  Lines that meet many others this
way are compared once more by shingles in the order of their exact counts.

Intermediate tables are written to the shared folder, so a lost executor costs
no finished step.  The texts are shuffled twice: to read the lines that share a
shingle, and to take out the repeated ones.  These joins never broadcast, so no
executor holds a table that grows with the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dbpulse.session import stored

#: A shingle among the first of more lines than this is frequent: its lines are compared by rarer shingles.
FREQUENT = 30
_LAST = (1 << 63) - 1


def numbered_lines(text: Column) -> Column:
    """A row for each line of a text, with its number from 0."""
    return F.posexplode(F.split(text, "\n")).alias("line", "said")


def one_blank(text: Column) -> Column:
    """The text in lower case with one blank between words; words are runs of anything but ASCII blanks."""
    text = F.lower(text)
    return F.when(text.rlike(r"[\t\x0B\f\r]|  "), F.regexp_replace(text, r"[ \t\x0B\f\r]+", " ")).otherwise(text)


def word_keys(line: Column) -> Column:
    """A number for each word of a line as ``one_blank`` gives it: its hash, below seven bits that put long words first."""
    return F.transform(F.split(F.trim(line), " "), lambda word: F.shiftleft(
        F.greatest(F.lit(0), F.lit(30) - F.length(word)).cast("bigint"), 56).bitwiseOR(F.shiftrightunsigned(F.xxhash64(word), 8)))


def _shingle(keys: Column, first: Column, at: Column, words: int) -> Column:
    return F.xxhash64(first, *(F.get(keys, at + k) for k in range(1, words)))


def _needed(size: Column, similarity: float) -> Column:
    """How many of a line's first shingles hold one of every similar line's first."""
    return (size - F.ceil(size * similarity - 1e-9) + 1).cast("int")


def line_prefixes(texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """One row per line with a word: at (doc_id, line), said (digest of its words), bounds of its size, and prefix.

    A line with fewer words than a shingle has one, made from all its words.
    ``least`` and ``most`` enclose the number of its distinct shingles.
    """
    lines = texts.select("doc_id", numbered_lines(one_blank(F.col("text")))).where("trim(said) != ''")
    keys = lines.select(F.struct("doc_id", "line").alias("at"), word_keys(F.col("said")).alias("keys"))
    most = F.greatest(F.lit(1), F.size("keys") - (words - 1))
    firsts = keys.select("at", "keys", most.alias("most"), F.sort_array(F.array_distinct(F.slice("keys", 1, most))).alias("firsts"))
    last = F.coalesce(F.get("firsts", _needed(F.col("most"), similarity) - 1), F.lit(_LAST))
    # The array of one binds ``last``, which is then worked out once a line, not once a word.
    prefix = F.transform(F.array(last), lambda last: F.array_distinct(F.array_compact(F.transform(
        F.slice("keys", 1, F.col("most")), lambda key, i: F.when(key <= last, _shingle(F.col("keys"), key, i, words))))))[0]
    return firsts.select("at", F.struct(F.xxhash64("keys"), F.xxhash64(F.lit(1), "keys")).alias("said"),
                         F.size("firsts").alias("least"), "most", prefix.alias("prefix"))


def _line_tokens(texts: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """(at, tokens) of the ``wanted`` lines (doc_id, lines): their distinct shingles."""
    lines = texts.join(wanted.hint("shuffle_hash"), "doc_id").select("doc_id", "lines", numbered_lines(F.col("text")))
    keys = lines.where(F.array_contains("lines", F.col("line"))).select(F.struct("doc_id", "line").alias("at"), word_keys(one_blank(F.col("said"))).alias("keys"))
    shingles = F.transform(F.slice("keys", 1, F.greatest(F.lit(1), F.size("keys") - (words - 1))),
                           lambda key, i: _shingle(F.col("keys"), key, i, words))
    return keys.select("at", F.array_distinct(shingles).alias("tokens"))


def _by_document(at: DataFrame) -> DataFrame:
    return at.groupBy("at.doc_id").agg(F.collect_set("at.line").alias("lines"))


def _rarest_first(bodies: DataFrame, similarity: float) -> DataFrame:
    """(token, at, least, most) of the first tokens of each line, ordered by their count over all ``bodies``."""
    tokens = bodies.select("at", F.explode("tokens").alias("token"))
    counts = tokens.groupBy("token").count().where("count > 1")
    ordered = (tokens.join(counts.hint("shuffle_hash"), "token", "left").groupBy("at")
               .agg(F.sort_array(F.collect_list(F.struct("count", "token"))).alias("all")))
    size = F.size("all")
    first = ordered.select("at", size.alias("least"), size.alias("most"), F.explode(F.slice("all", 1, _needed(size, similarity))).alias("one"))
    return first.where("one.count is not null").select("one.token", "at", "least", "most")


def repeated_lines(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """(doc_id, lines) of the line numbers to remove in each document: they match an earlier line.

    Order is by doc_id, then line number from 0.  Lines with fewer words than a
    shingle match only lines of the same words.  Lines without a word are never
    removed, nor are lines of rows without doc_id; rows with the same doc_id
    count as one document.  Copies with the same words are
    settled by one aggregate.  Each other line is compared first with the
    earliest line that shares a prefix token, which settles large groups of near
    copies without pairing them all; only lines without such a match are
    compared with every earlier line that passes the filters.
    """
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    lines = stored(line_prefixes(texts, words, similarity), "lines")
    copied = stored(lines.groupBy("said").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), "copied-lines")
    is_copy = F.coalesce(F.col("at") > F.col("first"), F.lit(False)).alias("copy")
    told = stored(lines.join(copied.hint("shuffle_hash"), "said", "left").select("at", is_copy, "least", "most", "prefix"), "told-lines")
    copies = told.where("copy").select("at")
    tokens = told.where("not copy").select(F.explode("prefix").alias("token"), "at", "least", "most")
    line, in_order = F.struct("at", "least", "most"), Window.partitionBy("token").orderBy("at")
    early = F.first(line).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    shared = tokens.select("*", early.alias("early"), F.lead("token").over(in_order).alias("next"))
    shared = stored(shared.where("next is not null or early.at < at").drop("next"), "shared-tokens")
    bodies = stored(_line_tokens(texts, _by_document(shared.select("at")), words), "line-tokens")
    passes = ((F.col("most") >= F.col("early.least") * similarity - 1e-9) & (F.col("early.most") >= F.col("least") * similarity - 1e-9)
              & (F.col("early.at") < F.col("at")))

    def verified(candidates: DataFrame) -> DataFrame:
        pairs = stored(candidates.where(passes).select("at", F.col("early.at").alias("before")).distinct(), "line-pairs")
        both = pairs.join(bodies, "at").join(bodies.select(F.col("at").alias("before"), F.col("tokens").alias("others")), "before")
        joint = F.size(F.array_intersect("tokens", "others"))
        return both.where(joint >= similarity * (F.size("tokens") + F.size("others") - joint) - 1e-9).select("at").distinct()

    settled = stored(verified(shared), "settled-lines")

    def still_open(tokens: DataFrame) -> DataFrame:
        return (tokens.join(settled, "at", "left_anti").select("token", "at", "least", "most")
                .join(tokens.select("token", line.alias("early")), "token"))

    frequent = stored(shared.groupBy("token").count().where(F.col("count") > FREQUENT).select("token"), "frequent-tokens")
    crowded = shared.join(frequent, "token", "left_semi").select("at").distinct()
    rarest = stored(_rarest_first(bodies.join(crowded, "at", "left_semi"), similarity), "rarest-tokens")
    rest = verified(still_open(shared.join(frequent, "token", "left_anti")).unionByName(still_open(rarest)))
    return _by_document(copies.union(settled).union(rest))


def remove_repeated_lines(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The documents without their repeated lines; columns stay, ``n_chars`` (if there) is the new length.

    Adds nothing.  A document whose every line repeats earlier ones goes;
    documents without repeated lines stay as they are, null and empty ones too.
    """
    gone = stored(repeated_lines(docs, words, similarity), "repeated-lines").withColumnRenamed("doc_id", "id").hint("shuffle_hash")
    joined = docs.select(F.struct("*").alias("doc")).join(gone, F.col("doc.doc_id") == F.col("id"), "left")
    kept = F.array_join(F.filter(F.split("doc.text", "\n"), lambda said, i: ~F.array_contains("lines", i)), "\n")
    joined = joined.withColumn("kept", F.when(F.col("id").isNotNull(), kept)).where(F.col("kept").isNull() | F.col("kept").rlike(r"\S"))
    changed = {"text": F.col("kept"), "n_chars": F.length("kept")}
    return joined.select(*(
        F.when(F.col("kept").isNotNull(), changed[f.name].cast(f.dataType)).otherwise(F.col("doc")[f.name]).alias(f.name)
        if f.name in changed else F.col("doc")[f.name].alias(f.name) for f in docs.schema))
