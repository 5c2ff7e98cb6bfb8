"""Cheap approximate answers: sketches and sampling instead of exact scans.

All of these are single aggregations whose per-task state is a fixed-size
sketch (HyperLogLog++, frequent-items, quantile summaries), merged across
tasks, so their cost does not grow with the number of distinct values.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscan.functions.scoring import utc_date
from lexiscan.operators.posts import distinct_posts, token_count, with_tokens
from lexiscan.operators.sentiment import post_sentiment


def approx_distinct_authors_per_day(tweets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: approximate distinct authors (HyperLogLog++) and exact distinct posts.

    With ``rsd=0.01`` the standard error is 1%, so a 5% bound holds with a
    wide margin.
    """
    posts = distinct_posts(tweets, ["tweet_id", "user_id", "created_at"])
    return posts.groupBy(utc_date("created_at").alias("day")).agg(
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("authors"),
        F.count(F.lit(1)).cast("bigint").alias("posts"),
    )


def approx_heavy_hitter_words(
    tweets: DataFrame, share: float = 0.005, floor_share: float = 0.004, items_tracked: int = 10_000
) -> DataFrame:
    """Tokens making up at least ``share`` of all token occurrences, from a
    frequent-items sketch built in one pass.

    The sketch keeps ``items_tracked`` counters per task; its count error is
    a small multiple of ``T / items_tracked``.  Tokens are kept when their
    estimate reaches the midpoint of ``floor_share`` and ``share``, so every
    token at ``share`` is listed and none below ``floor_share``.  At most
    ``1 / cut`` tokens can pass the cut, which bounds ``k`` without losing any.
    """
    cut = (share + floor_share) / 2
    k = int(math.ceil(1 / cut)) + 1
    posts = with_tokens(distinct_posts(tweets, ["tweet_id", "text"]))
    tokens = posts.select(F.explode("tokens").alias("token"))
    sketch = tokens.agg(
        F.expr(f"approx_top_k(token, {k}, {items_tracked})").alias("top"),
        F.count(F.lit(1)).cast("bigint").alias("T"),
    )
    return (
        sketch.select("T", F.explode("top").alias("e"))
        .select(
            F.col("e.item").alias("token"),
            F.col("e.count").cast("bigint").alias("occurrences"),
            (F.col("e.count") / F.col("T")).cast("double").alias("share"),
        )
        .where(F.col("share") >= cut)
    )


def approx_token_count_quantiles(tweets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per language: exact posts and approximate 50th, 90th and 99th percentile of tokens per post.

    ``percentile_approx`` with ``accuracy`` keeps the rank error below
    ``n / accuracy``.
    """
    posts = with_tokens(distinct_posts(tweets, ["tweet_id", "text", "lang"]))
    q = F.percentile_approx(token_count("tokens"), [0.5, 0.9, 0.99], accuracy)
    return posts.groupBy("lang").agg(F.count(F.lit(1)).cast("bigint").alias("posts"), q.alias("q")).select(
        "lang",
        "posts",
        F.col("q")[0].cast("bigint").alias("q50"),
        F.col("q")[1].cast("bigint").alias("q90"),
        F.col("q")[2].cast("bigint").alias("q99"),
    )


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows whose ``key`` falls in the sample: each key drawn independently with
    probability ``fraction``, decided by a seeded hash of the key, so the same
    seed gives the same sample on any partitioning and every copy of a key goes
    the same way."""
    u = F.xxhash64(F.col(key), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return df.where(u < F.lit(fraction))


def sampled_polarity_shares(tweets: DataFrame, lexicon: DataFrame, fraction: float = 0.05, seed: int = 7) -> DataFrame:
    """Share of each polarity (``unscored`` for null) among a hash sample of posts.

    Only the sampled posts are de-duplicated and scored.
    """
    sample = hash_sample(tweets.select("tweet_id", "text"), "tweet_id", fraction, seed)
    scored = post_sentiment(sample, lexicon).select(F.coalesce("polarity", F.lit("unscored")).alias("polarity"))
    counts = scored.groupBy("polarity").agg(F.count(F.lit(1)).cast("bigint").alias("sampled"))
    total = scored.agg(F.count(F.lit(1)).alias("_n"))
    return counts.crossJoin(total).select(
        "polarity", "sampled", (F.col("sampled") / F.col("_n")).cast("double").alias("share")
    )
