"""Post preparation: repeated deliveries, token sequences, bags of words.

Repeated deliveries of a post are identical rows, so every job that counts
posts collapses them with one keyed aggregation on ``tweet_id``.  The hash
partitioning that aggregation leaves behind is reused by later per-post
aggregations, so a post is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscan.functions.text import item_counts, post_tokens, utf16_at_least_two


def distinct_posts(tweets: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``tweet_id`` (copies are identical), keeping ``columns``."""
    cols = list(columns) if columns else tweets.columns
    if "tweet_id" not in cols:
        cols = ["tweet_id"] + cols
    return tweets.select(*cols).dropDuplicates(["tweet_id"])


def with_tokens(
    posts: DataFrame,
    text: str = "text",
    rt_rule: str = "tails",
    fold_case: bool = False,
    out: str = "tokens",
) -> DataFrame:
    """Add ``out``: the token array of kept posts, null for posts that are not kept.

    A post is kept when its text is non-null and at least two UTF-16 units long.
    """
    return posts.withColumn(
        out,
        F.when(utf16_at_least_two(text), post_tokens(text, rt_rule=rt_rule, fold_case=fold_case)),
    )


def token_count(tokens: str = "tokens"):
    """Tokens of a post, zero when the post is not kept."""
    return F.coalesce(F.size(tokens), F.lit(0)).cast("bigint")


def post_token_rows(tweets: DataFrame, rt_rule: str = "tails", fold_case: bool = False) -> DataFrame:
    """One row per token occurrence of every distinct kept post: ``tweet_id, position, token``."""
    posts = with_tokens(distinct_posts(tweets, ["tweet_id", "text"]), rt_rule=rt_rule, fold_case=fold_case)
    return posts.select("tweet_id", F.posexplode("tokens").alias("position", "token")).select(
        "tweet_id", F.col("position").cast("int"), "token"
    )


def bag_of_words(tweets: DataFrame) -> DataFrame:
    """Per post and distinct token, how often the token occurs: ``tweet_id, word, n``.

    Tokens are counted within their post's row, so they are never grouped across posts.
    """
    posts = with_tokens(distinct_posts(tweets, ["tweet_id", "text"]))
    return posts.select("tweet_id", F.inline(item_counts(F.col("tokens"))).alias("word", "n"))


def tweet_dedup(tweets: DataFrame) -> DataFrame:
    """One row per ``tweet_id`` with its columns as delivered and ``deliveries``."""
    carry = [c for c in tweets.columns if c != "tweet_id"]
    return tweets.groupBy("tweet_id").agg(
        *[F.first(c).alias(c) for c in carry],
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
    ).select("tweet_id", *carry, "deliveries")
