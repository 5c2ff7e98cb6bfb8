"""Human sentiment labels: consensus, annotator reliability, lexicon accuracy
and word-label association.

A vote is an annotator's latest valid label for a post: labels are trimmed
of white space (tabs included) and lower-cased, only ``positive``,
``negative`` and ``neutral`` count, and among an annotator's valid labels for
one post the latest ``labeled_at`` wins, ties to the larger
``annotation_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscan.functions.text import strip_white
from lexiscan.operators.posts import distinct_posts, with_tokens
from lexiscan.operators.sentiment import post_sentiment

LABELS = ["positive", "negative", "neutral"]


def votes(annotations: DataFrame) -> DataFrame:
    """One row per (tweet_id, annotator_id) with the annotator's latest valid ``label``."""
    cleaned = annotations.select(
        "tweet_id",
        "annotator_id",
        "annotation_id",
        "labeled_at",
        F.lower(strip_white("label")).alias("label"),
    ).where(F.col("label").isin(*LABELS))
    return cleaned.groupBy("tweet_id", "annotator_id").agg(
        F.max_by("label", F.struct("labeled_at", "annotation_id")).alias("label")
    )


def consensus(annotations: DataFrame) -> DataFrame:
    """Per voted post: votes, count per label and the strict-majority ``label`` (else null)."""
    v = votes(annotations)
    counts = v.groupBy("tweet_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("votes"),
        *[F.count_if(F.col("label") == lab).cast("bigint").alias(lab) for lab in LABELS],
    )
    p, n, u = F.col("positive"), F.col("negative"), F.col("neutral")
    label = (
        F.when((p > n) & (p > u), F.lit("positive"))
        .when((n > p) & (n > u), F.lit("negative"))
        .when((u > p) & (u > n), F.lit("neutral"))
    )
    return counts.withColumn("label", label).select("tweet_id", "votes", *LABELS, "label")


def annotator_agreement(annotations: DataFrame) -> DataFrame:
    """Per annotator: votes, votes on posts with a consensus, agreements and their rate."""
    v = votes(annotations)
    c = consensus(annotations).select("tweet_id", F.col("label").alias("consensus"))
    joined = v.join(c, "tweet_id", "left")
    agg = joined.groupBy("annotator_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("votes"),
        F.count_if(F.col("consensus").isNotNull()).cast("bigint").alias("compared"),
        F.count_if(F.col("consensus") == F.col("label")).cast("bigint").alias("agreed"),
    )
    return agg.withColumn(
        "rate", F.when(F.col("compared") > 0, F.col("agreed") / F.col("compared")).cast("double")
    )


def lexicon_vs_annotation(tweets: DataFrame, annotations: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Confusion counts of consensus label against lexicon polarity over collected posts."""
    scored = post_sentiment(tweets, lexicon).select("tweet_id", "polarity").where(F.col("polarity").isNotNull())
    labelled = consensus(annotations).select("tweet_id", "label").where(F.col("label").isNotNull())
    return (
        scored.join(labelled, "tweet_id")
        .groupBy("label", "polarity")
        .agg(F.count(F.lit(1)).cast("bigint").alias("posts"))
    )


def label_word_association(tweets: DataFrame, annotations: DataFrame, min_posts: int = 5) -> DataFrame:
    """Smoothed log-odds of each lower-cased token appearing in positive versus
    negative consensus-labelled posts, for tokens in at least ``min_posts`` of them."""
    labelled = consensus(annotations).select("tweet_id", "label").where(F.col("label").isin("positive", "negative"))
    posts = with_tokens(distinct_posts(tweets, ["tweet_id", "text"]), fold_case=False).join(labelled, "tweet_id")
    totals = posts.agg(
        F.count_if(F.col("label") == "positive").cast("bigint").alias("_pos_posts"),
        F.count_if(F.col("label") == "negative").cast("bigint").alias("_neg_posts"),
    )
    tokens = posts.select(
        "label", F.explode(F.array_distinct(F.transform("tokens", lambda t: F.lower(t)))).alias("token")
    )
    counts = tokens.groupBy("token").agg(
        F.count_if(F.col("label") == "positive").cast("bigint").alias("a"),
        F.count_if(F.col("label") == "negative").cast("bigint").alias("b"),
    ).where(F.col("a") + F.col("b") >= min_posts)
    a, b = F.col("a"), F.col("b")
    A, B = F.col("_pos_posts"), F.col("_neg_posts")
    log_odds = F.log((a + 1) / (A - a + 1)) - F.log((b + 1) / (B - b + 1))
    return counts.crossJoin(totals).select("token", "a", "b", log_odds.cast("double").alias("log_odds"))


__all__ = [
    "annotator_agreement",
    "consensus",
    "label_word_association",
    "lexicon_vs_annotation",
    "votes",
]
