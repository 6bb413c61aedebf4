"""Find credentials in texts: known shapes, and strings too random to be prose.

Three fixed shapes (an assignment to a credential name, a cloud access key, a
long hexadecimal string) are always reported.  Other long strings without
blanks are reported when some window of them has a high Shannon entropy for
its character class, unless an allow-list says what they are (identifiers,
paths, words, documentation examples).  Everything is column expressions on
one row at a time: no shuffle, so a very common source or text costs no more
than its rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dbpulse.llm.spans import bound, with_match_spans

ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGN_VALUE = r"""(?i)^(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{32,}"
#: What the entropy test looks at: long runs of the base64 alphabets.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: A text without any of these holds no span; most texts stop here.
GATE = r"(?i)password|passwd|secret|token|api_?key|AKIA|[A-Za-z0-9+/_=-]{20}"

KINDS = ("assign", "access", "hex", "entropy_hex", "entropy_base64")

#: Width of the sliding window in characters.
WINDOW = 20
#: Code of the first character that a candidate may hold, and how many lie between it and the last.
FIRST_CHARACTER, CHARACTERS = ord("+"), ord("z") - ord("+") + 1
#: Bits per character above which a window counts as random, by character class.
MIN_BITS = {"hex": 3.0, "base64": 3.8}

#: Strings that look random and are no secrets.
ALLOWED = (
    r"^[^0-9]*$",  # no digit: words, names, paths
    r"^[^A-Za-z]*$",  # no letter: numbers, rulers
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",  # universally unique identifiers
    r"(?i)example|sample|placeholder|changeme|your[_-]",  # documentation
    r"^(?:[A-Za-z]++[/_=-])++[A-Za-z]*+[0-9]{0,4}$",  # paths and slugs with a number at the end
    r"^(.)\1*$",  # one character repeated
)


def _terms(count: Column) -> Column:
    """n log2 n, the share of a character that occurs n times in a window."""
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def window_entropy(value: Column, enough: Column | float = math.inf, width: int = WINDOW) -> Column:
    """Largest Shannon entropy (bits per character) of any ``width``-long window of ``value``.

    The value may hold the characters of ``CANDIDATE``.  Each character's count
    in the window is kept: moving it by one changes two of them, and with them
    the sum of n log2 n.  Once a window has reached ``enough`` the rest isn't
    looked at.  Values shorter than the window give 0.
    """
    places = F.transform(F.split(value, ""), lambda c: F.ascii(c) - FIRST_CHARACTER + 1)
    return F.when(F.length(value) >= width, bound(places, lambda places: _largest_entropy(places, F.lit(enough), width))).otherwise(0.0)


def _changed(counts: Column, place: Column, by: int) -> Column:
    """The counts with one of them changed."""
    return F.concat(F.slice(counts, F.lit(1), place - 1), F.array(F.element_at(counts, place) + by),
                    F.slice(counts, place + 1, F.lit(CHARACTERS)))


def _largest_entropy(places: Column, enough: Column, width: int) -> Column:
    def move(state: Column, i: Column) -> Column:
        here, gone = F.element_at(places, i), F.element_at(places, F.greatest(i - width, F.lit(1)))
        left = F.when(i > width, _changed(state["counts"], gone, -1)).otherwise(state["counts"])
        return bound(left, lambda counts: F.struct(
            _changed(counts, here, 1).alias("counts"),
            (state["total"] + _terms(F.element_at(counts, here) + 1) - _terms(F.element_at(counts, here))
             - F.when(i > width, _terms(F.element_at(state["counts"], gone)) - _terms(F.element_at(counts, gone))).otherwise(0.0)).alias("total")))

    def step(state: Column, i: Column) -> Column:
        return F.when(state["best"] >= enough, state).otherwise(bound(move(state, i), lambda moved: F.struct(
            moved["counts"].alias("counts"), moved["total"].alias("total"),
            F.greatest(state["best"], F.when(i >= width, F.lit(math.log2(width)) - moved["total"] / width).otherwise(0.0)).alias("best"))))

    start = F.struct(F.array_repeat(F.lit(0), CHARACTERS).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(F.sequence(F.lit(1), F.size(places)), start, step, lambda state: state["best"])


def _entropy_kind(hit: Column) -> Column:
    """The span kind of a random-looking string, or null."""
    is_hex = hit.rlike(r"^(?:[0-9a-f]+|[0-9A-F]+)$")
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | hit.rlike(pattern)
    bits = window_entropy(hit, F.when(is_hex, MIN_BITS["hex"]).otherwise(MIN_BITS["base64"]))
    return (F.when(allowed, F.lit(None).cast("string"))
            .when(is_hex, F.when(bits >= MIN_BITS["hex"], F.lit("entropy_hex")))
            .when(bits >= MIN_BITS["base64"], F.lit("entropy_base64")))


def _labelled(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                                                 s["end"].alias("end"), F.lit(kind).alias("kind"),
                                                 s["hit"].alias("hit")))


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``: array of (start, rank, end, kind, hit), ordered by start, then kind.

    ``start`` and ``end`` count code points, ``end`` is exclusive; ``rank`` is
    the kind's place in ``KINDS``.  A null or empty text has none.  Kinds may
    overlap each other: a long hexadecimal token is found as an assignment, as
    ``hex`` and as a random string.  Rows and other columns stay as they are.
    """
    out = docs.withColumn("_scanned", F.when(F.col(text).rlike(GATE), F.col(text)))
    for pattern, name in ((ASSIGN, "_assign"), (ACCESS, "_access"), (HEX, "_hex"), (CANDIDATE, "_candidates")):
        out = with_match_spans(out, "_scanned", pattern, name)
    assigned = F.filter("_assign", lambda s: F.length(F.regexp_extract(s["hit"], ASSIGN_VALUE, 1)) >= 8)
    keys = F.filter("_access", lambda s: F.length(s["hit"]) >= 16)
    kinds = F.transform("_candidates", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                          s["hit"].alias("hit"), _entropy_kind(s["hit"]).alias("kind")))
    random = F.transform(
        F.filter("_random", lambda s: s["kind"].isNotNull()),
        lambda s: F.struct(s["start"].alias("start"),
                           F.when(s["kind"] == "entropy_hex", 3).otherwise(4).alias("rank"),
                           s["end"].alias("end"), s["kind"].alias("kind"), s["hit"].alias("hit")))
    return (
        out.withColumn("_random", kinds)
        .withColumn("secrets", F.sort_array(F.concat(_labelled(assigned, "assign"), _labelled(keys, "access"),
                                                     _labelled(F.col("_hex"), "hex"), random)))
        .drop("_scanned", "_assign", "_access", "_hex", "_candidates", "_random")
    )


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined; empty without spans."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts by fixed shape, a digest of their places, and all places.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256 (SHA-256 of the
    fixed shapes' ``kind:start:end`` list), spans (the list with random-looking
    strings too).  Null and empty texts have zero counts and an empty list.
    """
    found = scan_secrets(docs.select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    base = F.filter("secrets", lambda s: s["rank"] < 3)
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list(F.col("secrets")).alias("spans"))
