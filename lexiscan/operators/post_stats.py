"""Post analytics over distinct posts: polarity breakdowns, word and hashtag
rankings, lateness, reposts, author activity and data-quality side tables.

Every job first collapses repeated deliveries on ``tweet_id``.  Breakdowns by
author use partial (map-side) aggregation, so the bulk-posting account that
writes a tenth of all posts reaches the final aggregation as one row per map
task, not as a tenth of the data in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexiscan.functions.scoring import floored_idf, integer_ratio, utc_date, utc_hour
from lexiscan.functions.text import clean_letters, has_tokens, utf16_at_least_two
from lexiscan.operators.posts import bag_of_words, distinct_posts, token_count, with_tokens
from lexiscan.operators.sentiment import polarity_counts, post_sentiment
from lexiscan.operators.terms import kept_terms, term_match

#: Posts whose words one task tells apart by author in memory.
POSTS_PER_TASK = 100_000


def _count() -> F.Column:
    return F.count(F.lit(1)).cast("bigint")


# ---------------------------------------------------------------------------
# Polarity breakdowns
# ---------------------------------------------------------------------------


def sentiment_by_account(tweets: DataFrame, accounts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per author: handle from ``accounts`` (null if unknown), posts, counts by polarity, net."""
    scored = post_sentiment(tweets, lexicon, ["user_id"])
    counts = polarity_counts(scored, ["user_id"])
    handles = accounts.select("user_id", "screen_name")
    return counts.join(handles, "user_id", "left").select(
        "user_id",
        "screen_name",
        "posts",
        "positive",
        "negative",
        "neutral",
        "unscored",
        (F.col("positive") - F.col("negative")).cast("bigint").alias("net"),
    )


def sentiment_by_lang(tweets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Posts and counts by polarity per language value (null is a group)."""
    scored = post_sentiment(tweets, lexicon, ["lang"])
    return polarity_counts(scored, ["lang"]).select(
        "lang", "posts", "positive", "negative", "neutral", "unscored"
    )


def sentiment_hourly(tweets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Posts and counts by polarity per UTC hour of creation, however late they arrived."""
    scored = post_sentiment(tweets, lexicon, ["created_at"]).withColumn("hour_start", utc_hour("created_at"))
    return polarity_counts(scored, ["hour_start"]).select(
        "hour_start", "posts", "positive", "negative", "neutral", "unscored"
    )


# ---------------------------------------------------------------------------
# Words and hashtags
# ---------------------------------------------------------------------------


def _ranked(df: DataFrame, partition_by: list[str], order_by: list, k: int) -> DataFrame:
    """Keep the top ``k`` rows per group with ``rank`` 1..k.

    The ``rank <= k`` filter over ``row_number`` lets Spark add a partial
    group limit before the shuffle, so each map task ships at most ``k`` rows
    per group.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def top_words(tweets: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` tokens used by most posts (then most occurrences, then token)."""
    per_post = bag_of_words(tweets).withColumnRenamed("word", "token")
    per_token = per_post.groupBy("token").agg(
        _count().alias("posts"), F.sum("n").cast("bigint").alias("occurrences")
    )
    order = [F.col("posts").desc(), F.col("occurrences").desc(), F.col("token").asc()]
    top = per_token.orderBy(*order).limit(k)
    # k rows at most: ranking them in one partition is intended.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "token", "posts", "occurrences"
    )


def top_words_by_polarity(tweets: DataFrame, lexicon: DataFrame, k: int = 20) -> DataFrame:
    """Per polarity, the ``k`` tokens used by most posts of that polarity (ties by token)."""
    scored = post_sentiment(tweets, lexicon, keep_tokens=True).where(F.col("polarity").isNotNull())
    pairs = scored.select("polarity", F.explode("tokens").alias("token"))
    counts = pairs.groupBy("polarity", "token").agg(_count().alias("posts"))
    return _ranked(counts, ["polarity"], [F.col("posts").desc(), F.col("token").asc()], k).select(
        "polarity", "rank", "token", "posts"
    )


def hashtag_trends(tweets: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the ``k`` lower-cased hashtags carried by most posts."""
    posts = distinct_posts(tweets, ["tweet_id", "created_at", "hashtags"])
    tags = posts.select(
        "tweet_id",
        utc_date("created_at").alias("day"),
        F.explode(F.array_distinct(F.transform("hashtags", lambda t: F.lower(t)))).alias("hashtag"),
    ).where(F.col("hashtag").isNotNull() & (F.col("hashtag") != ""))
    counts = tags.groupBy("day", "hashtag").agg(_count().alias("posts"))
    return _ranked(counts, ["day"], [F.col("posts").desc(), F.col("hashtag").asc()], k).select(
        "day", "rank", "hashtag", "posts"
    )


def lexicon_hit_counts(tweets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per word-list entry: posts with a token equal to it and total equal tokens (zeros kept)."""
    hits = bag_of_words(tweets).join(lexicon.select("word"), "word", "left_semi")
    per_word = hits.groupBy("word").agg(_count().alias("posts"), F.sum("n").cast("bigint").alias("occurrences"))
    return lexicon.join(per_word, "word", "left").select(
        "word",
        "is_pos",
        "is_neg",
        F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
        F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences"),
    )


def post_length_stats(tweets: DataFrame) -> DataFrame:
    """Per language: posts, tokenless posts, mean and max tokens per post (zeros included)."""
    posts = with_tokens(distinct_posts(tweets, ["tweet_id", "text", "lang"]))
    n = token_count("tokens")
    return posts.groupBy("lang").agg(
        _count().alias("posts"),
        F.count_if(n == 0).cast("bigint").alias("tokenless"),
        F.avg(n).cast("double").alias("mean_tokens"),
        F.max(n).cast("bigint").alias("max_tokens"),
    )


# ---------------------------------------------------------------------------
# Time, reposts and authors
# ---------------------------------------------------------------------------


def late_arrivals(tweets: DataFrame) -> DataFrame:
    """Per UTC creation day: posts, posts over an hour late, over a day late, worst delay."""
    posts = distinct_posts(tweets, ["tweet_id", "created_at", "received_at"])
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("created_at")) / F.lit(1_000_000)).cast("bigint")
    return (
        posts.select(utc_date("created_at").alias("day"), delay.alias("delay"))
        .groupBy("day")
        .agg(
            _count().alias("posts"),
            F.count_if(F.col("delay") > 3600).cast("bigint").alias("late_posts"),
            F.count_if(F.col("delay") > 86400).cast("bigint").alias("late_over_day"),
            F.max("delay").cast("bigint").alias("max_delay_seconds"),
        )
    )


def retweet_share(tweets: DataFrame) -> DataFrame:
    """Per UTC creation day: posts, reposts, replies and texts starting with ``RT @``."""
    posts = distinct_posts(tweets, ["tweet_id", "created_at", "retweet_of", "reply_to", "text"])
    return posts.groupBy(utc_date("created_at").alias("day")).agg(
        _count().alias("posts"),
        F.count_if(F.col("retweet_of").isNotNull()).cast("bigint").alias("reposts"),
        F.count_if(F.col("reply_to").isNotNull()).cast("bigint").alias("replies"),
        F.count_if(F.coalesce(F.col("text").startswith("RT @"), F.lit(False))).cast("bigint").alias("rt_marked"),
    )


def account_activity(tweets: DataFrame) -> DataFrame:
    """Posts per author and UTC day with first and last posting time."""
    posts = distinct_posts(tweets, ["tweet_id", "user_id", "created_at"])
    return posts.groupBy("user_id", utc_date("created_at").alias("day")).agg(
        _count().alias("posts"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def orphan_posts(tweets: DataFrame, accounts: DataFrame) -> DataFrame:
    """Authors missing from ``accounts``: posts, distinct handles, first post time.

    Posts are aggregated per author before the anti-join, so the join sees one
    row per author however many posts the author wrote.
    """
    posts = distinct_posts(tweets, ["tweet_id", "user_id", "screen_name", "created_at"])
    per_author = posts.groupBy("user_id").agg(
        _count().alias("posts"),
        F.count_distinct("screen_name").cast("bigint").alias("handles"),
        F.min("created_at").alias("first_at"),
    )
    return per_author.join(accounts.select("user_id"), "user_id", "left_anti")


def tweet_quarantine(tweets: DataFrame, accounts: DataFrame) -> DataFrame:
    """Posts the sentiment job cannot score or attribute, one row per reason.

    Reasons: ``null_text``, ``too_short`` (under two UTF-16 units),
    ``no_tokens`` and ``unknown_user``.  Authors are reduced to distinct ids
    before they meet the accounts table, and posts are then joined only to the
    unknown authors (usually a handful, broadcast at run time when small), so
    an author with a tenth of all posts never forms a skewed join key against
    the full accounts table.
    """
    posts = distinct_posts(tweets, ["tweet_id", "user_id", "text"])
    unknown = (
        posts.select("user_id")
        .distinct()
        .join(accounts.select("user_id"), "user_id", "left_anti")
        .withColumn("_unknown", F.lit(True))
    )
    checked = posts.join(unknown, "user_id", "left")
    text = F.col("text")
    reasons = F.array_compact(
        F.array(
            F.when(text.isNull(), F.lit("null_text")),
            F.when(text.isNotNull() & ~utf16_at_least_two(text), F.lit("too_short")),
            F.when(utf16_at_least_two(text) & ~has_tokens(text), F.lit("no_tokens")),
            F.when(F.col("_unknown"), F.lit("unknown_user")),
        )
    )
    return checked.select("tweet_id", F.explode(reasons).alias("reason"))


# ---------------------------------------------------------------------------
# Term statistics over posts
# ---------------------------------------------------------------------------


def tweet_term_idf(tweets: DataFrame, search_terms: DataFrame) -> DataFrame:
    """The IDF report over distinct posts: N counts every post, null text included."""
    posts = distinct_posts(tweets, ["tweet_id", "text"]).withColumn("body", clean_letters(F.lower("text")))
    terms = kept_terms(search_terms)
    n = posts.agg(_count().alias("N"))
    dfs = term_match(posts, terms).groupBy("term_id").agg(_count().alias("df"))
    return (
        terms.join(dfs, "term_id", "left")
        .select("term_id", F.coalesce("df", F.lit(0)).cast("bigint").alias("df"))
        .crossJoin(n)
        .select(
            "term_id",
            F.col("N").alias("totalDocuments"),
            F.col("df").alias("documentFrequency"),
            integer_ratio("N", "df").alias("ratio"),
            floored_idf(integer_ratio("N", "df")).alias("idf"),
        )
    )


def hashtag_sentiment(tweets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per lower-cased hashtag: distinct posts carrying it and their counts by polarity.

    Posts are scored once, then exploded by tag; the per-tag aggregation is
    combined map-side, so a tag on a third of all posts still reaches the final
    aggregation as one row per map task.
    """
    scored = post_sentiment(tweets, lexicon, ["hashtags"])
    tags = scored.select(
        "polarity", F.explode(F.array_distinct(F.transform("hashtags", lambda t: F.lower(t)))).alias("hashtag")
    ).where(F.col("hashtag").isNotNull() & (F.col("hashtag") != ""))
    return polarity_counts(tags, ["hashtag"]).select("hashtag", "posts", "positive", "negative", "neutral", "unscored")


def sentiment_by_source_app(tweets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Posts and counts by polarity per posting client (null is a group)."""
    scored = post_sentiment(tweets, lexicon, ["source_app"])
    return polarity_counts(scored, ["source_app"]).select(
        "source_app", "posts", "positive", "negative", "neutral", "unscored"
    )


def emerging_words(tweets: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` lower-cased words whose number of authors grew most against the seven days before.

    ``before`` sums the daily authors over a frame of calendar days, so days on which nobody
    used the word add nothing.  Days without a full week of posts before them are left out.
    """
    tasks = max(tweets.sparkSession.sparkContext.defaultParallelism, tweets.count() // POSTS_PER_TASK)
    spread = tweets.repartition(tasks, "tweet_id")
    posts = with_tokens(distinct_posts(spread, ["tweet_id", "user_id", "created_at", "text"]))
    used = posts.select(utc_date("created_at").alias("day"), "user_id", F.explode("tokens").alias("word"))
    users = used.select("day", F.lower("word").alias("word"), "user_id").distinct()
    daily = users.groupBy("day", "word").agg(F.count(F.lit(1)).alias("authors"))
    week = Window.partitionBy("word").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    counted = daily.withColumn("before", F.coalesce(F.sum("authors").over(week), F.lit(0)))
    counted = counted.withColumn("growth", 7 * F.col("authors") / (F.col("before") + 7))
    first = tweets.agg(F.min(utc_date("created_at")).alias("_first"))
    full = counted.crossJoin(first).where(F.datediff("day", "_first") >= 7)
    by_growth = Window.partitionBy("day").orderBy(F.desc("growth"), F.desc("authors"), "word")
    ranked = full.withColumn("rank", F.row_number().over(by_growth)).where(F.col("rank") <= k)
    return ranked.select("day", "rank", "word", "authors", "before", "growth")
