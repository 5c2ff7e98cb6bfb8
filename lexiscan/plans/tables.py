"""Jobs that land and maintain tables: ingestion with quarantine, keyed merges,
partition backfills and the four-report run.

Tables are plain Parquet folders.  Keyed merges write only their changes
(:mod:`lexiscan.sources.keyed`), which readers fold and a separate job compacts;
reruns are idempotent by construction of each merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscan.functions.scoring import utc_date
from lexiscan.operators import articles as ar
from lexiscan.operators import lexicon as lx
from lexiscan.operators import sentiment as st
from lexiscan.operators.sentiment import polarity_counts
from lexiscan.sources import readers as rd
from lexiscan.sources import schemas
from lexiscan.sources.keyed import KeyedTable, LatestRows
from lexiscan.sources.sinks import materialize, replace_partitions, work_dir
from lexiscan.plans import reports

# ---------------------------------------------------------------------------
# Ingestion
# ---------------------------------------------------------------------------


def _read_input(spark: SparkSession, path: str, schema, fmt: str) -> DataFrame:
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    raise ValueError("fmt must be 'json' or 'parquet'")


def tweet_ingest(spark: SparkSession, source: str, out_root: str, fmt: str = "parquet") -> DataFrame:
    """Land post deliveries as ``<out_root>/posts`` (one row per post with text,
    partitioned by ``created_date``) and ``<out_root>/quarantine`` (null text).

    Repeated deliveries are identical rows, so one keyed aggregation keeps any
    one of them.  Both outputs are overwritten, so a rerun leaves the same
    tables.  Returns the landed posts table.
    """
    raw = _read_input(spark, source, schemas.TWEETS, fmt)
    carry = [c for c in raw.columns if c != "tweet_id"]
    posts = raw.groupBy("tweet_id").agg(*[F.first(c).alias(c) for c in carry]).select("tweet_id", *carry)
    clean = posts.where(F.col("text").isNotNull()).withColumn("created_date", utc_date("created_at"))
    bad = posts.where(F.col("text").isNull()).select("tweet_id", F.lit("null_text").alias("reason"))
    out = out_root.rstrip("/")
    clean.write.mode("overwrite").partitionBy("created_date").parquet(f"{out}/posts")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    landed = spark.read.parquet(f"{out}/posts")
    return landed.select(*[c for c in schemas.TWEETS.fieldNames()], "created_date")


def news_ingest(spark: SparkSession, source: str, out_root: str, fmt: str = "parquet") -> DataFrame:
    """Land news responses as ``<out_root>/articles`` (one row per non-null element
    of an ok response) and ``<out_root>/quarantine`` (failed responses).
    Both are overwritten; returns the landed article table."""
    raw = _read_input(spark, source, schemas.NEWS_RESPONSES, fmt)
    out = out_root.rstrip("/")
    ar.article_table(raw).write.mode("overwrite").parquet(f"{out}/articles")
    ar.response_quarantine(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/articles").select(*ar.ARTICLE_COLUMNS)


def tweet_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return tweet_ingest(spark, rd.table_path(root, "tweets"), work_dir(spark, "tweet_ingest"))


def news_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return news_ingest(spark, rd.table_path(root, "news_responses"), work_dir(spark, "news_ingest"))


# ---------------------------------------------------------------------------
# Keyed merges
# ---------------------------------------------------------------------------

SENTIMENT_COLUMNS = ["tweet_id", "user_id", "created_at", "positive_count", "negative_count", "polarity"]


def sentiment_scores(spark: SparkSession, path: str) -> LatestRows:
    """The stored sentiment table at ``path``, keyed by ``tweet_id``."""
    return LatestRows(spark, path, "tweet_id")


def merge_sentiment(spark: SparkSession, target: str, tweets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Merge a batch of posts into the sentiment table at ``target``, keyed by ``tweet_id``.

    Only posts with new ids are scored and written; ids already in the table, or deleted
    from it, are left as they are.  A post's score depends only on its text, so merging batches in any
    order, or again, yields the same table.  Returns the new current table.
    """
    table = sentiment_scores(spark, target)
    known = table.keys()
    fresh = tweets if known is None else tweets.join(known, "tweet_id", "left_anti")
    table.put(st.sentiment_table(fresh, lexicon).select(*SENTIMENT_COLUMNS))
    return table.read()


def tweet_sentiment_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge the whole tweets table into a fresh sentiment table, then merge it
    again to show the rerun changes nothing."""
    tweets = rd.tweets(spark, root)
    lexicon = lx.lexicon_load(rd.positive_lexicon(spark, root), rd.negative_lexicon(spark, root))
    target = work_dir(spark, "tweet_sentiment_upsert")
    merge_sentiment(spark, target, tweets, lexicon)
    return merge_sentiment(spark, target, tweets, lexicon)


CATALOG_COLUMNS = [
    "url",
    "title",
    "description",
    "content",
    "source_name",
    "published_at",
    "first_fetched_at",
    "last_fetched_at",
    "times_seen",
]
_VERSION_KEY = ["_v_fetched_at", "_v_response_id", "_v_neg_position"]
_FIELDS = ["title", "description", "content", "source_name", "published_at"]


def _element_rows(elements: DataFrame) -> DataFrame:
    """Article elements as one-element catalog rows, with their version key."""
    return elements.select(
        "url",
        *_FIELDS,
        F.col("fetched_at").alias("first_fetched_at"),
        F.col("fetched_at").alias("last_fetched_at"),
        F.lit(1).cast("bigint").alias("times_seen"),
        F.col("fetched_at").alias("_v_fetched_at"),
        F.col("response_id").alias("_v_response_id"),
        (-F.col("position")).alias("_v_neg_position"),
    )


def _fold_catalog(rows: DataFrame) -> DataFrame:
    """Combine catalog rows per url: latest version wins, first/last times, summed sightings.

    Every rule is associative and commutative, so stored rows and new elements
    fold the same way in any order; ``max_by`` is combined map-side, so a url
    returned by thousands of responses reaches the final step as one row per task.
    """
    vkey = F.struct(*[F.col(k) for k in _VERSION_KEY])
    return rows.groupBy("url").agg(
        F.max_by(F.struct(F.struct(*_FIELDS).alias("f"), vkey.alias("k")), vkey).alias("w"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("last_fetched_at").alias("last_fetched_at"),
        F.sum("times_seen").cast("bigint").alias("times_seen"),
    ).select(
        "url",
        *[F.col(f"w.f.{f}").alias(f) for f in _FIELDS],
        "first_fetched_at",
        "last_fetched_at",
        "times_seen",
        *[F.col(f"w.k.{k}").alias(k) for k in _VERSION_KEY],
    )


def article_catalog(spark: SparkSession, path: str) -> KeyedTable:
    """The stored catalog at ``path``: articles by url, and the elements that were merged."""
    return KeyedTable(spark, path, {"catalog": _fold_catalog, "seen": None})


def merge_catalog(spark: SparkSession, target: str, responses: DataFrame) -> DataFrame:
    """Upsert the articles of a batch of responses into the catalog at ``target``.

    Elements already merged (same ``response_id`` and position) are skipped,
    so rerunning a batch changes nothing; per url the catalog keeps the
    version from the latest ``fetched_at`` (ties to the larger
    ``response_id``, then the smaller position), the first and last fetch
    time and how many elements carried it.  Both rules are commutative, so
    batches may arrive in any order.  Only what the batch adds is written.
    Returns the new current catalog.
    """
    table = article_catalog(spark, target)
    elements = (
        ar.article_table(responses)
        .where(F.col("url").isNotNull())
        .select("response_id", "position", "fetched_at", "url", *_FIELDS)
        .dropDuplicates(["response_id", "position"])
    )
    seen = table.rows("seen")
    fresh = elements if seen is None else elements.join(seen, ["response_id", "position"], "left_anti")
    table.change({"catalog": _fold_catalog(_element_rows(fresh)), "seen": fresh.select("response_id", "position")})
    return table.read("catalog").select(*CATALOG_COLUMNS)


def article_catalog_merge_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge all news responses into a fresh catalog, then merge them again."""
    responses = rd.news_responses(spark, root)
    target = work_dir(spark, "article_catalog_merge")
    merge_catalog(spark, target, responses)
    return merge_catalog(spark, target, responses)


# ---------------------------------------------------------------------------
# Partition backfill
# ---------------------------------------------------------------------------


def sentiment_backfill(
    spark: SparkSession,
    tweets: DataFrame,
    lexicon: DataFrame,
    table_path: str,
    dates: list[dt.date] | None = None,
) -> DataFrame:
    """Rescore the posts created on ``dates`` (default: every date present) and
    replace only those ``created_date`` partitions of the table at ``table_path``.

    A chosen date without posts ends up with an empty partition.  Returns per
    processed date with posts: posts and counts by polarity.
    """
    day = utc_date("created_at")
    if dates is None:
        dates = [r[0] for r in tweets.select(day.alias("day")).distinct().collect()]
    if not dates:
        return polarity_counts(spark.createDataFrame([], "created_date date, polarity string"), ["created_date"])
    # Plain bounds on the time reach the scan; the exact dates are tested behind them.
    first, last = min(dates) - dt.timedelta(days=1), max(dates) + dt.timedelta(days=2)
    near = tweets.where((F.col("created_at") >= F.lit(first)) & (F.col("created_at") < F.lit(last)))
    posts = near.withColumn("created_date", day).where(F.col("created_date").isin(list(dates)))
    scored = st.post_sentiment(posts, lexicon, ["user_id", "created_at", "created_date"])
    table = materialize(scored.select(*SENTIMENT_COLUMNS, "created_date"), "backfill")
    replace_partitions(table, table_path, "created_date", dates)
    return polarity_counts(table, ["created_date"])


def sentiment_backfill_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    tweets = rd.tweets(spark, root)
    lexicon = lx.lexicon_load(rd.positive_lexicon(spark, root), rd.negative_lexicon(spark, root))
    return sentiment_backfill(spark, tweets, lexicon, work_dir(spark, "sentiment_backfill_by_day"))


# ---------------------------------------------------------------------------
# The four reports
# ---------------------------------------------------------------------------


def analysis_run_job(spark: SparkSession, root: str) -> DataFrame:
    names = ["tweets", "positive_lexicon", "negative_lexicon", "news_responses", "search_terms"]
    inputs = {n: rd.table_path(root, n) for n in names}
    return reports.analysis_run(spark, inputs, work_dir(spark, "analysis_run"))
