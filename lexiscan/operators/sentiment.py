"""Word-list sentiment: scoring, the numbered report and its variants.

A post's distinct tokens are exploded, looked up in the word-list table with
an equi-join (the table is small and fixed, so the planner broadcasts it from
its file-size estimate and falls back to a shuffle join if it is not), and
folded back per post.  Because the posts are already hash-partitioned by
``tweet_id`` when they are de-duplicated, the fold-back aggregation runs in
the same stage: one shuffle per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscan.functions.scoring import polarity
from lexiscan.functions.text import has_tokens, utf16_at_least_two
from lexiscan.operators.ordering import running_offset
from lexiscan.operators.posts import with_tokens

REPORT_COLUMNS = ["tweetNumber", "tweet", "positiveWords", "negativeWords", "polarity"]


def _bracketed(words) -> F.Column:
    return F.when(F.size(words) > 0, F.concat(F.lit("["), F.array_join(words, ", "), F.lit("]")))


def score_posts(
    posts: DataFrame,
    lexicon: DataFrame,
    key: str = "tweet_id",
    tokens: str = "tokens",
    count: str = "distinct",
    words: bool = False,
    keep_tokens: bool = False,
) -> DataFrame:
    """Score posts that carry a token array (null for posts that are not kept).

    ``posts`` must be unique on ``key``; its other columns (besides
    ``tokens``) are carried along and should be narrow (drop the text first).
    Adds ``positive_count``, ``negative_count`` and ``polarity``; with
    ``words=True`` also ``positive_words``/``negative_words`` (matched distinct
    tokens, binary ascending); with ``keep_tokens=True`` the post's distinct
    tokens as ``tokens``.  With ``count="distinct"`` a token counts once per
    post; with ``count="occurrences"`` every occurrence counts.  Counts and
    polarity are null for a post without tokens.

    The post's distinct tokens are exploded, looked up with an equi-join and
    folded back grouped by the key and the narrow carried columns, so the
    fold-back hashes small keys whatever the length of the text and is
    combined map-side before its (narrow) shuffle.
    """
    if count not in ("distinct", "occurrences"):
        raise ValueError("count must be 'distinct' or 'occurrences'")
    carry = [c for c in posts.columns if c not in (key, tokens)]
    listed = F.array_distinct(tokens) if count == "distinct" else F.col(tokens)
    lookup = lexicon.select(F.col("word").alias("_word"), "is_pos", "is_neg")
    exploded = posts.select(
        key, *carry, F.coalesce(F.size(tokens), F.lit(0)).alias("_ntok"), F.explode_outer(listed).alias("_word")
    )
    hits = exploded.join(lookup, "_word", "left")
    pos_hit = F.coalesce(F.col("is_pos"), F.lit(False))
    neg_hit = F.coalesce(F.col("is_neg"), F.lit(False))
    aggs = [F.count_if(pos_hit).alias("_pos"), F.count_if(neg_hit).alias("_neg")]
    if words:
        aggs += [
            F.array_sort(F.array_distinct(F.collect_list(F.when(pos_hit, F.col("_word"))))).alias("positive_words"),
            F.array_sort(F.array_distinct(F.collect_list(F.when(neg_hit, F.col("_word"))))).alias("negative_words"),
        ]
    if keep_tokens:
        aggs.append(F.collect_list("_word").alias(tokens))
    folded = hits.groupBy(key, *carry, "_ntok").agg(*aggs)
    scored_ok = F.col("_ntok") > 0
    return (
        folded.withColumn("positive_count", F.when(scored_ok, F.col("_pos")).cast("bigint"))
        .withColumn("negative_count", F.when(scored_ok, F.col("_neg")).cast("bigint"))
        .withColumn("polarity", polarity("positive_count", "negative_count"))
        .drop("_pos", "_neg", "_ntok")
    )


def post_sentiment(
    tweets: DataFrame,
    lexicon: DataFrame,
    columns: list[str] | None = None,
    rt_rule: str = "tails",
    fold_case: bool = False,
    count: str = "distinct",
    words: bool = False,
    keep_tokens: bool = False,
) -> DataFrame:
    """One scored row per distinct ``tweet_id``.

    Keeps ``columns`` (besides ``tweet_id``; keep them narrow) and adds
    ``positive_count``, ``negative_count`` and ``polarity`` (null for null,
    too short or tokenless text), the matched word arrays with ``words=True``
    and the distinct tokens with ``keep_tokens=True``.
    """
    columns = list(columns or [])
    keep = ["tweet_id", "text"] + [c for c in columns if c not in ("tweet_id", "text")]
    # Deliveries of one post are identical rows, so de-duplicating on every
    # kept column is the same as on tweet_id, and stays a hash aggregation.
    posts = with_tokens(tweets.select(*keep).distinct(), rt_rule=rt_rule, fold_case=fold_case)
    if "text" not in columns:
        posts = posts.drop("text")
    return score_posts(posts, lexicon, count=count, words=words, keep_tokens=keep_tokens)


def sentiment_table(tweets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The keyed sentiment table: ``tweet_id, user_id, created_at, positive_count,
    negative_count, polarity`` for every distinct post."""
    return post_sentiment(tweets, lexicon, ["user_id", "created_at"]).select(
        "tweet_id", "user_id", "created_at", "positive_count", "negative_count", "polarity"
    )


def flatten_scored(scored: DataFrame) -> DataFrame:
    """Render scored posts (with ``tokens`` and the matched word arrays) as report strings.

    ``tweet`` is the distinct tokens in binary order joined by single spaces;
    ``positiveWords``/``negativeWords`` are the matched tokens as ``[a, b]``,
    null when none; everything is null for a post without tokens.
    """
    has = F.coalesce(F.size("tokens"), F.lit(0)) > 0
    return scored.select(
        "*",
        F.when(has, F.array_join(F.array_sort(F.array_distinct("tokens")), " ")).alias("tweet"),
        F.when(has, _bracketed(F.col("positive_words"))).alias("positiveWords"),
        F.when(has, _bracketed(F.col("negative_words"))).alias("negativeWords"),
    )


def sentiment_report(
    tweets: DataFrame,
    lexicon: DataFrame,
    rt_rule: str = "tails",
    fold_case: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """The numbered sentiment report, one row per delivered post with usable text.

    Rows whose text is null or shorter than two UTF-16 units are dropped;
    repeated deliveries each give a row.  ``tweet`` is the post's distinct
    tokens in binary order joined by spaces, ``positiveWords`` and
    ``negativeWords`` the matched tokens as ``[a, b]`` (null when none), and
    ``tweetNumber`` numbers rows with tokens 1, 2, ... by ``received_at`` then
    ``tweet_id``.  A row without tokens has all five report columns null.

    Scoring runs once per distinct post; copies are restored at the end, and
    the numbering weights each post by its copies, so no step works on all
    rows in one task.
    """
    kept = tweets.select("tweet_id", "received_at", "text").where(utf16_at_least_two("text"))
    # Deliveries of one post are identical rows: grouping on all three columns
    # counts the copies with a hash aggregation.
    per_post = kept.groupBy("tweet_id", "received_at", "text").agg(F.count(F.lit(1)).alias("copies"))
    scored = score_posts(
        with_tokens(per_post.withColumn("_version", F.xxhash64("text")), rt_rule=rt_rule, fold_case=fold_case).drop("text"),
        lexicon, words=True, keep_tokens=True
    )
    has = F.size("tokens") > 0

    # Only ids, times and weights are numbered; the numbers join the scored posts on those.
    version = F.xxhash64("text").alias("_version")
    weights = per_post.select(
        "tweet_id", "received_at", version, F.when(has_tokens("text", rt_rule), F.col("copies")).otherwise(0).alias("_weight")
    )
    starts = running_offset(
        weights, ["received_at", "tweet_id", "_version"], weight=F.col("_weight"), out="_start", buckets=buckets
    ).select(*(F.col(c).alias(f"_n_{c}") for c in ("tweet_id", "received_at", "_version")), "_start")
    same = [scored[c].eqNullSafe(starts[f"_n_{c}"]) for c in ("tweet_id", "received_at", "_version")]
    numbered = scored.join(starts, same)
    copies = flatten_scored(numbered).select("*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy"))
    return copies.select(
        "tweet_id",
        F.when(has, F.col("_start") + F.col("_copy")).cast("bigint").alias("tweetNumber"),
        "tweet",
        "positiveWords",
        "negativeWords",
        F.when(has, F.col("polarity")).alias("polarity"),
    )


def sentiment_by_occurrences(tweets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Polarity counting every occurrence of a listed word, per distinct kept post with tokens."""
    scored = post_sentiment(tweets, lexicon, count="occurrences")
    return scored.where(F.col("polarity").isNotNull()).select(
        "tweet_id",
        F.col("positive_count").alias("pos_occurrences"),
        F.col("negative_count").alias("neg_occurrences"),
        "polarity",
    )


def polarity_counts(scored: DataFrame, group_cols: list[str]) -> DataFrame:
    """Posts and counts by polarity per group; ``unscored`` counts null polarity."""
    p = F.col("polarity")
    return scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).cast("bigint").alias("posts"),
        F.count_if(p == "Positive").cast("bigint").alias("positive"),
        F.count_if(p == "Negative").cast("bigint").alias("negative"),
        F.count_if(p == "Neutral").cast("bigint").alias("neutral"),
        F.count_if(p.isNull()).cast("bigint").alias("unscored"),
    )
