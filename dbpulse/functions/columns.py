"""Column expressions shared by the ingest transforms and the views.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEC = "decimal(38,6)"
COUNTER = "decimal(20,0)"

# A value is numeric when it is an optionally negative integer with an
# optional fraction; blanks or exponents do not count.
NUMERIC_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def round_dec(col, scale: int) -> Column:
    """Round half away from zero to ``scale`` places, typed ``decimal(38,6)``."""
    return F.round(_c(col).cast("double"), scale).cast(DEC)


def ratio(num, den) -> Column:
    """Fractional ``num / den``; a zero or NULL divisor gives NULL (never raises)."""
    return F.try_divide(_c(num).cast("double"), F.nullif(_c(den).cast("double"), F.lit(0.0)))


def clamp_delta(cur, prev) -> Column:
    """Counter delta with reset clamp: ``greatest(cur - prev, 0)``; a NULL side gives 0."""
    return F.greatest(_c(cur) - _c(prev), F.lit(0))


def seconds_between(later, earlier) -> Column:
    """Fractional seconds from ``earlier`` to ``later`` (microsecond exact)."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(1_000_000.0)


def whole_seconds_between(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated toward zero."""
    diff = F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))
    return (diff / F.lit(1_000_000)).cast("bigint")


def data_age_seconds(ts, as_of, floor_zero: bool = False) -> Column:
    """Seconds from ``ts`` to ``as_of`` rounded half away from zero."""
    age = F.round(seconds_between(as_of, ts), 0).cast("bigint")
    return F.greatest(age, F.lit(0).cast("bigint")) if floor_zero else age


def sha256_text(col) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text; NULL is hashed as ''."""
    return F.sha2(F.coalesce(_c(col), F.lit("")), 256)


def is_numeric_text(col) -> Column:
    """True when the text is a plain decimal number (NULL gives False)."""
    return F.coalesce(_c(col).rlike(NUMERIC_PATTERN), F.lit(False))


def numeric_or_null(col, dtype: str = DEC) -> Column:
    """The value as ``dtype`` when it is numeric text, else NULL; never raises."""
    return F.when(is_numeric_text(col), _c(col).try_cast(dtype))


def yn(cond: Column) -> Column:
    """'Y' when the condition holds, else 'N' (NULL counts as not holding)."""
    return F.when(F.coalesce(cond, F.lit(False)), F.lit("Y")).otherwise(F.lit("N"))


def risk_ladder(rules: Sequence[tuple[Column, str]], default: str = "NORMAL") -> Column:
    """First matching rule wins; a NULL test falls through to the next rule."""
    expr = None
    for cond, level in rules:
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def risk_reason(rules: Iterable[tuple[Column, str]], sep: str = ", ") -> Column:
    """Labels of the rules that hold, in order, joined by ``sep``; NULL if none."""
    parts = [F.when(cond, F.lit(label)) for cond, label in rules]
    return F.nullif(F.concat_ws(sep, *parts), F.lit(""))


def classify_prefix(col, rules: Sequence[tuple[str, str]], default: str | None,
                    case_insensitive: bool = True) -> Column:
    """Label by the first rule whose prefix the text starts with."""
    text = F.lower(_c(col)) if case_insensitive else _c(col)
    expr = None
    for prefix, label in rules:
        p = prefix.lower() if case_insensitive else prefix
        cond = text.startswith(p)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    fallback = F.lit(default) if default is not None else F.lit(None).cast("string")
    return fallback if expr is None else expr.otherwise(fallback)


def trim_blank(col) -> Column:
    """Strip leading/trailing spaces, tabs, CR and LF; empty text becomes NULL."""
    return F.nullif(F.regexp_replace(_c(col), r"^[ \t\r\n]+|[ \t\r\n]+$", ""), F.lit(""))


def minute_bucket(ts) -> Column:
    """UTC minute of a timestamp."""
    return F.date_trunc("minute", _c(ts))


def five_sec_bucket(ts) -> Column:
    """Minute plus 5*floor(s/5) seconds, s = seconds in the minute rounded half up.

    A second of 59.6 rounds to 60, so the row lands in the next minute's first bucket.
    """
    ts = _c(ts)
    minute = F.date_trunc("minute", ts)
    sec = F.round(seconds_between(ts, minute), 0)
    offset = (F.floor(sec / F.lit(5)) * F.lit(5)).cast("bigint")
    return F.timestamp_add("SECOND", offset, minute)
