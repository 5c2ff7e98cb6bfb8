"""Column expressions shared by the operators; all are built-in Spark expressions."""

from lexiscan.functions.text import (
    LETTER_RUNS,
    RT_TAILS,
    article_body,
    clean_letters,
    has_tokens,
    is_blank,
    occurrences,
    post_tokens,
    strip_white,
    utf16_at_least_two,
    word_count,
)
from lexiscan.functions.scoring import floored_idf, integer_ratio, polarity, utc_date, utc_hour

__all__ = [
    "LETTER_RUNS",
    "RT_TAILS",
    "article_body",
    "clean_letters",
    "floored_idf",
    "has_tokens",
    "integer_ratio",
    "is_blank",
    "occurrences",
    "polarity",
    "post_tokens",
    "strip_white",
    "utc_date",
    "utc_hour",
    "utf16_at_least_two",
    "word_count",
]
