"""Sources and exactly-once sinks for the streaming jobs.

Micro-batch results are written through ``foreachBatch`` into folders named
by the batch id, so a batch that Spark replays after a failure rewrites the
same folder instead of adding rows.  Running results (per-author counts,
per-window counts, first alerts) are kept as the small contribution of each
batch and folded per key when read, so no batch rewrites what others wrote.

Jobs that must count a post once keep the keys they counted, by day of event
time.  A batch looks up only the days it has rows for.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

#: Tasks among which the rows of one day are spread when they are stored.
DAY_FILES = 16
_GLOB_CHARS = set("*?[]{}")


def stream_path(path: str) -> str:
    """A path the file stream source accepts.

    The source treats a plain path as a folder; a single file is addressed by
    turning its last character into a one-character class, which makes the
    path a glob that matches exactly that file.
    """
    if any(c in path for c in _GLOB_CHARS):
        return path
    if "://" not in path and os.path.isfile(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files under ``path`` as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def write_batch_folder(df: DataFrame, root: str, batch_id: int) -> None:
    """Overwrite ``<root>/batch_id=<n>`` with the batch's rows (idempotent on replay)."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={batch_id}")


def read_batch_folders(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All rows written by :func:`write_batch_folder` under ``root``."""
    if not _exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_folded(
    spark: SparkSession, root: str, schema: StructType, keys: list[str], fold: Callable[[str], Column]
) -> DataFrame:
    """The batch folders under ``root`` with one row per key: ``fold`` combines each other column."""
    values = [c for c in schema.fieldNames() if c not in keys]
    return read_batch_folders(spark, root, schema).groupBy(*keys).agg(*(fold(c).alias(c) for c in values))


def unseen(rows: DataFrame, root: str, batch_id: int, keys: list[str], time: str) -> DataFrame:
    """One row per ``keys`` that no earlier batch gave to :func:`remember`, with its ``day``.

    Rows with equal keys must have equal ``time``.  What this batch itself
    stored before a failure does not count, so a replay finds the same rows.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("day", F.floor(F.unix_seconds(time) / 86400))
    days = [r["day"] for r in rows.select("day").distinct().collect()]
    folders = [f for f in (f"{root}/day={d}" for d in days) if _exists(spark, f)]
    fresh = rows.dropDuplicates(keys)
    if not folders:
        return fresh
    seen = spark.read.option("basePath", root).parquet(*folders).where(F.col("batch_id") < batch_id)
    seen = seen.select(*(F.col(k).alias(f"_seen_{k}") for k in keys))
    return fresh.join(seen, [F.col(k).eqNullSafe(F.col(f"_seen_{k}")) for k in keys], "left_anti")


def remember(rows: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Store rows of :func:`unseen` under ``<root>/day=<d>/batch_id=<n>`` and return them as stored."""
    spark = rows.sparkSession
    (
        rows.repartition("day", F.pmod(F.xxhash64(*rows.columns), F.lit(DAY_FILES)))
        .withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day", "batch_id")
        .parquet(root)
    )
    schema = StructType([*rows.schema.fields, StructField("batch_id", LongType())])
    return spark.read.schema(schema).parquet(root).where(F.col("batch_id") == batch_id)
