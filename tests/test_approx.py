"""Sketch and sampling jobs stay within their stated error bounds."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from lexiscan.operators import approx as ap
from lexiscan.operators import lexicon as lx
from lexiscan.operators import posts as po
from lexiscan.operators import sentiment as st
from lexiscan.sources import readers as rd


@pytest.fixture(scope="module")
def root():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def test_distinct_authors_within_five_percent(spark, root):
    tweets = rd.tweets(spark, root)
    got = {r["day"]: (r["authors"], r["posts"]) for r in ap.approx_distinct_authors_per_day(tweets).collect()}
    exact = po.distinct_posts(tweets, ["tweet_id", "user_id", "created_at"]).groupBy(
        F.to_date("created_at").alias("day")
    ).agg(F.count_distinct("user_id").alias("a"), F.count("*").alias("p"))
    for r in exact.collect():
        authors, posts = got[r["day"]]
        assert posts == r["p"]
        assert abs(authors - r["a"]) <= 0.05 * r["a"]


def test_heavy_hitters_bounds(spark, root):
    tweets = rd.tweets(spark, root)
    tokens = po.post_token_rows(tweets)
    total = tokens.count()
    exact = {r["token"]: r["count"] for r in tokens.groupBy("token").count().collect()}
    got = {r["token"]: r["occurrences"] for r in ap.approx_heavy_hitter_words(tweets).collect()}
    for token, n in exact.items():
        if n >= 0.005 * total:
            assert token in got
        if n < 0.004 * total:
            assert token not in got
    for token, n in got.items():
        assert abs(n - exact[token]) <= 0.001 * total


def test_quantile_ranks_within_one_percent(spark, root):
    tweets = rd.tweets(spark, root)
    got = {r["lang"]: r for r in ap.approx_token_count_quantiles(tweets).collect()}
    posts = po.with_tokens(po.distinct_posts(tweets, ["tweet_id", "text", "lang"]))
    counts = {}
    for r in posts.select("lang", po.token_count("tokens").alias("n")).collect():
        counts.setdefault(r["lang"], []).append(r["n"])
    for lang, values in counts.items():
        values.sort()
        n = len(values)
        assert got[lang]["posts"] == n
        for q, col in [(0.5, "q50"), (0.9, "q90"), (0.99, "q99")]:
            v = got[lang][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_sampled_shares_within_bound_and_repeatable(spark, root):
    tweets = rd.tweets(spark, root)
    lex = lx.lexicon_load(rd.positive_lexicon(spark, root), rd.negative_lexicon(spark, root))
    a = {r["polarity"]: (r["sampled"], r["share"]) for r in ap.sampled_polarity_shares(tweets, lex, 0.1, 3).collect()}
    b = {r["polarity"]: (r["sampled"], r["share"]) for r in ap.sampled_polarity_shares(tweets, lex, 0.1, 3).collect()}
    assert a == b
    n = sum(s for s, _ in a.values())
    exact = st.post_sentiment(tweets, lex).select(F.coalesce("polarity", F.lit("unscored")).alias("p"))
    total = exact.count()
    for r in exact.groupBy("p").count().collect():
        p = r["count"] / total
        share = a.get(r["p"], (0, 0.0))[1]
        assert abs(share - p) <= 4 * math.sqrt(p * (1 - p) / n) + 1 / n
