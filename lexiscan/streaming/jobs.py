"""Structured Streaming versions of the jobs.

Every job reads its input table as a file stream, keeps its progress in a
checkpoint folder and can be stopped and restarted at any point; the final
result does not depend on how the input was split into micro-batches.

- Jobs over all posts drop repeated deliveries with Spark's own streaming
  de-duplication and keep every id they have seen.
- Windowed jobs judge lateness row by row, from the times in the row alone.  A
  watermark would also drop punctual posts that come after newer ones, so
  these jobs keep the posts they counted in tables by day instead.
- Scoring, counting and matching run on each micro-batch in ``foreachBatch``
  with the batch operators; each batch adds its own small result (see
  :mod:`lexiscan.streaming.state`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexiscan.functions.scoring import utc_hour
from lexiscan.functions.text import article_body
from lexiscan.operators import articles as ar
from lexiscan.operators import lexicon as lx
from lexiscan.operators.posts import with_tokens
from lexiscan.operators.sentiment import polarity_counts, score_posts
from lexiscan.operators.terms import kept_terms, term_match
from lexiscan.sources import readers as rd
from lexiscan.sources import schemas
from lexiscan.sources.sinks import work_dir
from lexiscan.streaming.state import (
    read_batch_folders,
    read_folded,
    read_stream,
    remember,
    unseen,
    write_batch_folder,
)

SENTIMENT_STREAM_SCHEMA = (
    "tweet_id bigint, received_at timestamp, positive_count bigint, negative_count bigint, polarity string"
)
ACCOUNT_STREAM_SCHEMA = (
    "user_id bigint, posts bigint, positive bigint, negative bigint, neutral bigint, unscored bigint"
)
WINDOW_STREAM_SCHEMA = (
    "window_start timestamp, window_end timestamp, posts bigint, positive bigint, negative bigint, "
    "neutral bigint, unscored bigint"
)
HASHTAG_STATE_SCHEMA = "window_start timestamp, window_end timestamp, hashtag string, posts bigint"
ALERT_STATE_SCHEMA = "term_id bigint, url string, first struct<fetched_at:timestamp,response_id:bigint>"


def _run(query_builder, checkpoint: str, batch_fn) -> None:
    """Start a stream with ``foreachBatch``, process everything available, stop."""
    q = (
        query_builder.writeStream.foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _schema(spark: SparkSession, ddl: str):
    return spark.createDataFrame([], ddl).schema


# ---------------------------------------------------------------------------
# Posts
# ---------------------------------------------------------------------------


def sentiment_stream(
    spark: SparkSession,
    tweets_path: str,
    lexicon: DataFrame,
    out_root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Score each post once as it arrives and append it to ``<out_root>/table``.

    Returns the whole table: one row per distinct ``tweet_id`` with the
    received time of its first delivery, the word-list counts and polarity.
    """
    out = out_root.rstrip("/")
    posts = (
        read_stream(spark, tweets_path, schemas.TWEETS, max_files_per_trigger)
        .select("tweet_id", "received_at", "text")
        .dropDuplicates(["tweet_id"])
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        scored = score_posts(with_tokens(batch).drop("text"), lexicon, words=False)
        write_batch_folder(
            scored.select("tweet_id", "received_at", "positive_count", "negative_count", "polarity"),
            f"{out}/table",
            batch_id,
        )

    _run(posts, f"{out}/_checkpoint", each)
    return read_batch_folders(spark, f"{out}/table", _schema(spark, SENTIMENT_STREAM_SCHEMA))


def account_sentiment_stream(
    spark: SparkSession,
    tweets_path: str,
    lexicon: DataFrame,
    out_root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running polarity counts per author, each post counted once.

    Each micro-batch is scored and stored as per-author counts, so the author
    writing a tenth of all posts adds one row per batch.
    """
    out = out_root.rstrip("/")
    posts = (
        read_stream(spark, tweets_path, schemas.TWEETS, max_files_per_trigger)
        .select("tweet_id", "user_id", "text")
        .dropDuplicates(["tweet_id"])
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        scored = score_posts(with_tokens(batch).drop("text"), lexicon, words=False)
        write_batch_folder(polarity_counts(scored, ["user_id"]), f"{out}/counts", batch_id)

    _run(posts, f"{out}/_checkpoint", each)
    return read_folded(spark, f"{out}/counts", _schema(spark, ACCOUNT_STREAM_SCHEMA), ["user_id"], F.sum)


def sentiment_stream_windows(
    spark: SparkSession,
    tweets_path: str,
    lexicon: DataFrame,
    out_root: str,
    lateness_hours: int = 2,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly polarity counts by creation time; a delivery more than
    ``lateness_hours`` after its hour ends is ignored and never stored.

    Posts count once, in whatever order and batches they arrive.
    """
    out = out_root.rstrip("/")
    start = utc_hour("created_at")
    end = start + F.expr("INTERVAL 1 HOUR")
    posts = (
        read_stream(spark, tweets_path, schemas.TWEETS, max_files_per_trigger)
        .where(F.col("received_at") <= end + F.expr(f"INTERVAL {lateness_hours} HOURS"))
        .select("tweet_id", "text", start.alias("window_start"), end.alias("window_end"))
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen(batch, f"{out}/posts", batch_id, ["tweet_id"], "window_start")
        scored = score_posts(with_tokens(fresh).drop("text"), lexicon, words=False)
        kept = remember(scored.select("tweet_id", "window_start", "window_end", "polarity", "day"), f"{out}/posts", batch_id)
        write_batch_folder(polarity_counts(kept, ["window_start", "window_end"]), f"{out}/counts", batch_id)

    _run(posts, f"{out}/_checkpoint", each)
    schema = _schema(spark, WINDOW_STREAM_SCHEMA)
    return read_folded(spark, f"{out}/counts", schema, ["window_start", "window_end"], F.sum)


def trending_hashtags_stream(
    spark: SparkSession,
    tweets_path: str,
    out_root: str,
    k: int = 10,
    lateness_hours: int = 2,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Top ``k`` lower-cased hashtags per sliding one-hour window (every 15 minutes).

    A delivery more than ``lateness_hours`` after a window's end is ignored
    there.  A post counts once per window and tag; the ranking is taken when
    the result is read.
    """
    out = out_root.rstrip("/")
    tags = (
        read_stream(spark, tweets_path, schemas.TWEETS, max_files_per_trigger)
        .select(
            "tweet_id",
            "received_at",
            F.window("created_at", "1 hour", "15 minutes").alias("w"),
            F.array_distinct(F.transform("hashtags", lambda t: F.lower(t))).alias("tags"),
        )
        .where(F.col("received_at") <= F.col("w.end") + F.expr(f"INTERVAL {lateness_hours} HOURS"))
        .select(
            "tweet_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), F.explode("tags").alias("hashtag")
        )
        .where("hashtag <> ''")
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen(batch, f"{out}/tags", batch_id, ["tweet_id", "window_start", "hashtag"], "window_start")
        kept = remember(fresh, f"{out}/tags", batch_id)
        counts = kept.groupBy("window_start", "window_end", "hashtag").agg(F.count(F.lit(1)).alias("posts"))
        write_batch_folder(counts, f"{out}/counts", batch_id)

    _run(tags, f"{out}/_checkpoint", each)
    keys = ["window_start", "window_end", "hashtag"]
    counts = read_folded(spark, f"{out}/counts", _schema(spark, HASHTAG_STATE_SCHEMA), keys, F.sum)
    w = Window.partitionBy("window_start").orderBy(F.col("posts").desc(), F.col("hashtag").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("window_start", "rank", "hashtag", "posts")
    )


# ---------------------------------------------------------------------------
# News
# ---------------------------------------------------------------------------


def news_stream_ingest(
    spark: SparkSession,
    responses_path: str,
    out_root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Unnest responses into ``<out_root>/articles`` and quarantine failed ones in
    ``<out_root>/quarantine``, one batch folder per micro-batch.  Returns the
    article table."""
    out = out_root.rstrip("/")
    responses = read_stream(spark, responses_path, schemas.NEWS_RESPONSES, max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(ar.article_table(batch), f"{out}/articles", batch_id)
        write_batch_folder(ar.response_quarantine(batch), f"{out}/quarantine", batch_id)

    _run(responses, f"{out}/_checkpoint", each)
    schema = ar.article_table(spark.createDataFrame([], schemas.NEWS_RESPONSES)).schema
    return read_batch_folders(spark, f"{out}/articles", schema)


def term_alert_stream(
    spark: SparkSession,
    responses_path: str,
    search_terms: DataFrame,
    out_root: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One alert per (kept term, url): the earliest response holding a version of
    the url whose body contains the term.

    Each batch stores the earliest ``(fetched_at, response_id)`` of its own
    matches; the smallest over all batches is the alert, so replays and earlier
    responses that arrive late settle on the same one.
    """
    out = out_root.rstrip("/")
    terms = kept_terms(search_terms)
    elems = (
        read_stream(spark, responses_path, schemas.NEWS_RESPONSES, max_files_per_trigger)
        .select("response_id", "fetched_at", F.explode("articles").alias("a"))
        .where(F.col("a").isNotNull() & F.col("a.url").isNotNull())
        .select(
            "response_id",
            "fetched_at",
            F.col("a.url").alias("url"),
            article_body("a.content", "a.description", "a.title").alias("body"),
        )
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        first = F.min(F.struct("fetched_at", "response_id")).alias("first")
        write_batch_folder(term_match(batch, terms).groupBy("term_id", "url").agg(first), f"{out}/first", batch_id)

    _run(elems, f"{out}/_checkpoint", each)
    alerts = read_folded(spark, f"{out}/first", _schema(spark, ALERT_STATE_SCHEMA), ["term_id", "url"], F.min)
    return alerts.select(
        "term_id", "url", F.col("first.fetched_at").alias("first_fetched_at"), F.col("first.response_id").alias("response_id")
    )


# ---------------------------------------------------------------------------
# Jobs of (spark, root)
# ---------------------------------------------------------------------------


def _lexicon(spark: SparkSession, root: str) -> DataFrame:
    return lx.lexicon_load(rd.positive_lexicon(spark, root), rd.negative_lexicon(spark, root))


def sentiment_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return sentiment_stream(
        spark, rd.table_path(root, "tweets"), _lexicon(spark, root), work_dir(spark, "sentiment_stream")
    )


def account_sentiment_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return account_sentiment_stream(
        spark, rd.table_path(root, "tweets"), _lexicon(spark, root), work_dir(spark, "account_sentiment_stream")
    )


def sentiment_stream_windows_job(spark: SparkSession, root: str) -> DataFrame:
    return sentiment_stream_windows(
        spark, rd.table_path(root, "tweets"), _lexicon(spark, root), work_dir(spark, "sentiment_stream_windows")
    )


def trending_hashtags_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return trending_hashtags_stream(spark, rd.table_path(root, "tweets"), work_dir(spark, "trending_hashtags_stream"))


def news_stream_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return news_stream_ingest(spark, rd.table_path(root, "news_responses"), work_dir(spark, "news_stream_ingest"))


def term_alert_stream_job(spark: SparkSession, root: str) -> DataFrame:
    return term_alert_stream(
        spark, rd.table_path(root, "news_responses"), rd.search_terms(spark, root), work_dir(spark, "term_alert_stream")
    )
