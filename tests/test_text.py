"""Token, body, word-count and occurrence rules on hand-made values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexiscan.functions.text import (
    article_body,
    is_blank,
    occurrences,
    post_tokens,
    strip_white,
    utf16_at_least_two,
    word_count,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, tokens",
    [
        ("RT @fan: love it https://t.co/x1", ["fan", "love", "it", "https", "t", "co", "x"]),
        ("The GREAT CAT in Toronto", ["G", "CAT", "in"]),
        ("greatThanks", ["great"]),
        ("well-known café", ["well", "known", "caf"]),
        ("good good good bad slow", ["good", "good", "good", "bad", "slow"]),
        ("12345 !!", []),
        ("R T", ["R", "T"]),
        ("aTb", ["a"]),
    ],
)
def test_default_tokens(spark, text, tokens):
    assert one(spark, post_tokens(F.col("v")), text) == tokens


def test_token_rt_variant_keeps_words(spark):
    assert one(spark, post_tokens(F.col("v"), rt_rule="token"), "RT @x: The GREAT Toronto RTs") == [
        "x",
        "The",
        "GREAT",
        "Toronto",
        "RTs",
    ]


def test_folded_tokens_see_original_case_first(spark):
    assert one(spark, post_tokens(F.col("v"), fold_case=True), "The Good DAY") == ["good", "day"]


@pytest.mark.parametrize(
    "text, kept",
    [(None, False), ("", False), ("a", False), ("ab", True), ("\U0001F600", True), ("é", False)],
)
def test_utf16_length_rule(spark, text, kept):
    assert one(spark, utf16_at_least_two(F.col("v")), text) is kept


def test_article_body_writes_null_fields_as_words(spark):
    df = spark.createDataFrame([("Canada's Canadair jets", None, "Canada")], "c string, d string, t string")
    assert df.select(article_body("c", "d", "t")).first()[0] == "canada s canadair jets null canada"


@pytest.mark.parametrize(
    "body, m",
    [
        ("canada s canadair jets null canada", 6),
        (" study at dalhousie university of halifax canada ", 8),
        (" ", 0),
        ("a", 1),
    ],
)
def test_word_count_keeps_leading_empty_piece(spark, body, m):
    assert one(spark, word_count(F.col("v")), body) == m


@pytest.mark.parametrize("body, term, f", [("ererer", "erer", 1), ("canada canadair", "canada", 2), ("abc", "x", 0)])
def test_occurrences_do_not_overlap(spark, body, term, f):
    df = spark.createDataFrame([(body, term)], "b string, t string")
    assert df.select(occurrences("b", "t")).first()[0] == f


def test_white_space_helpers(spark):
    assert one(spark, strip_white(F.col("v")), "\t Positive \t") == "Positive"
    assert one(spark, is_blank(F.col("v")), "  \t") is True
    assert one(spark, is_blank(F.col("v")), " a ") is False


# Random strings mixing the letters that matter to the rules with separators.
_ALPHABET = list("RTrtaAbZ ") + ["-", "1", "é", "\U0001F600", "\t"]


@pytest.mark.parametrize("rt_rule", ["tails", "token"])
def test_has_tokens_agrees_with_tokens(spark, rt_rule):
    import random

    from lexiscan.functions.text import has_tokens

    rng = random.Random(11)
    texts = ["".join(rng.choice(_ALPHABET) for _ in range(rng.randint(0, 8))) for _ in range(3000)]
    texts += ["RT", "R", "T", "RTa", "aRT", "TR RT", "RT RT x"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = df.select(
        "v", has_tokens(F.col("v"), rt_rule).alias("h"), (F.size(post_tokens(F.col("v"), rt_rule=rt_rule)) > 0).alias("t")
    )
    bad = got.where(F.col("h") != F.col("t")).collect()
    assert bad == []


def test_item_counts(spark):
    from lexiscan.functions.text import item_counts

    rows = [(["b", "a", "b", "B", "b"],), (["x"],), ([],), (None,)]
    got = spark.createDataFrame(rows, "v array<string>").select(item_counts(F.col("v")).alias("c")).collect()
    assert [None if r.c is None else [tuple(x) for x in r.c] for r in got] == [[("B", 1), ("a", 1), ("b", 3)], [("x", 1)], [], None]
