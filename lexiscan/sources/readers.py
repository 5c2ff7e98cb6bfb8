"""Readers for the raw inputs: Parquet tables, JSON lines and plain word lists.

Each reader applies a declared schema from :mod:`lexiscan.sources.schemas`.
Paths are always arguments; nothing here knows where data lives.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexiscan.sources import schemas
from lexiscan.sources.sinks import materialize


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the known tables from ``root`` with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def tweets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tweets")


def accounts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "accounts")


def news_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "news_responses")


def tweet_annotations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tweet_annotations")


def positive_lexicon(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "positive_lexicon")


def negative_lexicon(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "negative_lexicon")


def search_terms(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_terms")


def read_posts_json(spark: SparkSession, path: str) -> DataFrame:
    """Post records as JSON lines, read with the tweets columns as declared types."""
    return spark.read.schema(schemas.TWEETS).json(path)


def read_news_json(spark: SparkSession, path: str) -> DataFrame:
    """News-search responses, one JSON object per line, with the declared nested schema."""
    return spark.read.schema(schemas.NEWS_RESPONSES).json(path)


def with_line_numbers(scan: DataFrame, out: str) -> DataFrame:
    """Add ``out``: the 1-based place of each record in its files, which follow each other by path.

    ``scan`` must come straight from a file reader.  A large file is read in splits by many
    tasks, so a record's place is the start of its split, a running sum over one small row per
    split, plus its place in the split.  The records are written once, since a second scan could
    cut the files elsewhere.
    """
    landed = materialize(
        scan.select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_at"),
        ),
        "records",
    )
    splits = landed.groupBy("_file", "_split").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_records"))
    before = Window.orderBy("_file", "_split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.withColumn("_start", F.coalesce(F.sum("_records").over(before), F.lit(0)))
    numbered = landed.join(starts, ["_file", "_split"])
    return numbered.select((F.col("_start") + F.col("_at") - F.col("_first") + 1).alias(out), *scan.columns)


def read_raw_posts(spark: SparkSession, path: str) -> DataFrame:
    """Posts from JSON lines that hold only ``text``: the line number serves as ``tweet_id``, ``received_at`` is null."""
    lines = with_line_numbers(spark.read.schema("text string").json(path), "tweet_id")
    return lines.withColumn("received_at", F.lit(None).cast("timestamp"))


def read_raw_news(spark: SparkSession, path: str) -> DataFrame:
    """News responses from JSON lines that hold only ``articles``: the line number serves as
    ``response_id``, ``fetched_at`` is null."""
    articles = schemas.NEWS_RESPONSES["articles"]
    lines = with_line_numbers(spark.read.schema(schemas.T.StructType([articles])).json(path), "response_id")
    return lines.withColumn("fetched_at", F.lit(None).cast("timestamp"))


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """A word list file read as text lines, verbatim: ``word`` and 1-based ``line_no``.

    The line number comes from the file's own order.  Each file is read whole
    by one task (``wholetext``) only to recover line order; word lists are small
    by nature.  For large inputs pass them as a ``(word, line_no)`` table instead.
    """
    pieces = F.split(F.col("value"), "\r?\n")
    # A file that ends with a newline yields one trailing empty piece; it is not a line.
    lines = F.when(
        (F.size(pieces) > 0) & (F.element_at(pieces, -1) == ""),
        F.slice(pieces, 1, F.size(pieces) - 1),
    ).otherwise(pieces)
    text = spark.read.text(path, wholetext=True)
    return text.select(F.posexplode(lines).alias("pos", "word")).select(
        "word", (F.col("pos") + 1).cast("bigint").alias("line_no")
    )


def require_inputs(paths: dict[str, str]) -> None:
    """Fail early with a clear message when a named input does not exist.

    Only local or mounted paths can be checked here; URIs with a scheme are
    left to Spark, which raises its own error on a missing path.
    """
    missing = [
        f"{name}: {path}"
        for name, path in paths.items()
        if "://" not in path and not path.startswith("file:") and not os.path.exists(path)
    ]
    if missing:
        raise FileNotFoundError("missing input(s): " + "; ".join(missing))
