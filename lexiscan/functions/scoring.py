"""Scoring math and time bucketing as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITIVE = "Positive"
NEGATIVE = "Negative"
NEUTRAL = "Neutral"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def polarity(pos: str | Column, neg: str | Column) -> Column:
    """Neutral on a tie (0-0 included), Negative when negatives lead, else Positive.

    Null when either count is null, i.e. for a post that was not scored.
    """
    p, n = _c(pos), _c(neg)
    return (
        F.when(p.isNull() | n.isNull(), F.lit(None).cast("string"))
        .when(p == n, F.lit(NEUTRAL))
        .when(n > p, F.lit(NEGATIVE))
        .otherwise(F.lit(POSITIVE))
    )


def integer_ratio(n: str | Column, df: str | Column) -> Column:
    """``n`` integer-divided by ``df`` as a double; null when ``df`` is 0 or null."""
    d = _c(df)
    return F.when(d > 0, F.floor(_c(n).cast("bigint") / d)).cast("double")


def floored_idf(ratio: str | Column) -> Column:
    """Base-10 log of ``ratio`` floored to two decimals (exact for powers of ten)."""
    return (F.floor(F.log10(_c(ratio)) * 100) / 100).cast("double")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """Start of the UTC hour containing a timestamp."""
    micros = F.floor(F.unix_micros(_c(ts)) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR)
    return F.timestamp_micros(micros.cast("bigint"))
