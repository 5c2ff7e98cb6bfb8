"""Text preparation as Spark column expressions.

Everything here is a built-in JVM expression (regexp_replace, split,
array_remove, ...), so it stays inside whole-stage code generation and never
crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any run of characters that are not ASCII letters; digits go too.
LETTER_RUNS = "[^A-Za-z]+"
# A capital R or T followed by at least one non-space character.  Applied after
# LETTER_RUNS it removes the tail of every word from an R or T onwards.
RT_TAILS = r"[RT][^\s]+"
# The standalone repost marker, for the token-level variant of the RT rule.
RT_MARKER = "RT"

# Unicode white space (space, tab, no-break space, ...), for trimming and blank tests.
_WHITE = r"(?U)[\s\p{Z}]"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utf16_at_least_two(text: str | Column) -> Column:
    """True when ``text`` is non-null and at least two UTF-16 code units long.

    Spark counts code points, so a single character outside the Basic
    Multilingual Plane (four UTF-8 bytes, two UTF-16 units) is let through by
    the byte-length test.
    """
    t = _c(text)
    return F.coalesce((F.length(t) >= 2) | (F.octet_length(t) == 4), F.lit(False))


def clean_letters(text: str | Column) -> Column:
    """Replace every run of non-ASCII-letter characters with one space (no trim)."""
    return F.regexp_replace(_c(text), LETTER_RUNS, " ")


def post_tokens(text: str | Column, rt_rule: str = "tails", fold_case: bool = False) -> Column:
    """Token array of a post: letters only, split on spaces, empties dropped.

    ``rt_rule="tails"`` removes every capital R or T and the rest of its word
    (so ``The`` vanishes and ``GREAT`` becomes ``G``); ``rt_rule="token"``
    removes only tokens equal to ``RT``.  ``fold_case`` lower-cases tokens after
    the RT rule has seen the original case.
    """
    cleaned = clean_letters(text)
    if rt_rule == "tails":
        cleaned = F.regexp_replace(cleaned, RT_TAILS, " ")
    elif rt_rule != "token":
        raise ValueError(f"rt_rule must be 'tails' or 'token', not {rt_rule!r}")
    if fold_case and rt_rule == "tails":
        cleaned = F.lower(cleaned)
    tokens = F.array_remove(F.split(cleaned, " "), "")
    if rt_rule == "token":
        tokens = F.array_remove(tokens, RT_MARKER)
        if fold_case:
            tokens = F.split(F.lower(F.array_join(tokens, " ")), " ")
            tokens = F.array_remove(tokens, "")
    return tokens


def item_counts(items: Column) -> Column:
    """How often each distinct item of an array occurs: an array of ``item, n``, null for a null array.

    The items are sorted and equal neighbours counted within the row, so no task holds more
    than one row's items, however many rows it reads.
    """
    once = lambda value, use: F.transform(F.array(value), use)[0]
    last_of_run = lambda ordered: F.filter(
        F.transform(ordered, lambda x, i: F.struct(x.alias("item"), (i + 1).alias("end"))),
        lambda p: ~p["item"].eqNullSafe(F.get(ordered, p["end"])) | (p["end"] == F.size(ordered)),
    )
    lengths = lambda runs: F.transform(
        runs,
        lambda p, i: F.struct(p["item"].alias("item"), (p["end"] - F.coalesce(F.get(runs, i - 1)["end"], F.lit(0))).cast("bigint").alias("n")),
    )
    return once(once(F.sort_array(items), last_of_run), lengths)


def has_tokens(text: str | Column, rt_rule: str = "tails") -> Column:
    """True when :func:`post_tokens` of ``text`` would be non-empty, without building it.

    A token survives the tails rule exactly when some run of ASCII letters
    starts with a letter other than R or T, or is a lone R or T; under the
    token rule, when some run is not exactly ``RT``.  One regex search that
    usually stops at the first word replaces two rewrites and a split.
    """
    if rt_rule == "tails":
        pattern = r"(?<![A-Za-z])(?:[A-QSU-Za-z]|[RT](?![A-Za-z]))"
    elif rt_rule == "token":
        pattern = r"(?<![A-Za-z])(?!RT(?![A-Za-z]))[A-Za-z]"
    else:
        raise ValueError(f"rt_rule must be 'tails' or 'token', not {rt_rule!r}")
    return F.coalesce(_c(text).rlike(pattern), F.lit(False))


def article_body(content: str | Column, description: str | Column, title: str | Column) -> Column:
    """Searchable body of an article.

    Content, description and title joined by single spaces, a null field
    written as the word ``null``, lower-cased, then every run of non-letters
    replaced by one space.  The result holds only ``a-z`` and single spaces.
    """
    joined = F.concat_ws(
        " ",
        F.coalesce(_c(content), F.lit("null")),
        F.coalesce(_c(description), F.lit("null")),
        F.coalesce(_c(title), F.lit("null")),
    )
    return clean_letters(F.lower(joined))


def word_count(body: str | Column) -> Column:
    """Pieces of ``body`` split on single spaces, keeping a leading empty piece
    and dropping trailing empty ones (so a body starting with a space counts one
    extra word, and an all-space body counts zero)."""
    trimmed = F.rtrim(_c(body))
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, " "))).cast("bigint")


def occurrences(body: str | Column, term: str | Column) -> Column:
    """Non-overlapping occurrences of ``term`` in ``body``, counted left to right."""
    b, t = _c(body), _c(term)
    removed = F.length(b) - F.length(F.replace(b, t, F.lit("")))
    return (removed / F.length(t)).cast("bigint")


def strip_white(value: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs included)."""
    return F.regexp_replace(_c(value), rf"^{_WHITE}+|{_WHITE}+$", "")


def is_blank(value: str | Column) -> Column:
    """True for the empty string or a string of only Unicode white space."""
    return _c(value).rlike(rf"^{_WHITE}*$")
