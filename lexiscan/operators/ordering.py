"""Gapless numbering and running offsets without a single-task window.

A global ``row_number()`` (or one partitioned by a single hot key) moves every
row into one task.  Here the rows are range-partitioned by the partition keys
and the full sort order, which cuts them at sampled quantiles: sparse keys,
outliers and bursts all give partitions of about equal size.  Each row keeps the
number of its partition as its bucket.  Buckets are summed, the few totals get
a running sum, and each row adds its place within its own bucket.

The bucketed rows are written once to the shared checkpoint folder, since
quantiles could be cut elsewhere if a lost task were computed again.  Pass
narrow rows and join the numbers back where rows carry long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexiscan.sources.sinks import materialize


def with_buckets(df: DataFrame, sort_by: list[str | Column], buckets: int | None = None) -> DataFrame:
    """Add ``_bucket``: increasing along ``sort_by``, with about equally many rows each."""
    count = [] if buckets is None else [buckets]
    return materialize(df.repartitionByRange(*count, *sort_by).withColumn("_bucket", F.spark_partition_id()), "buckets")


def running_offset(
    df: DataFrame,
    order_by: list[str | Column],
    weight: Column | None = None,
    partition_by: list[str] | None = None,
    out: str = "_offset",
    buckets: int | None = None,
) -> DataFrame:
    """Add column ``out``: the sum of ``weight`` over rows that sort before this one.

    ``order_by`` is the full sort order within ``partition_by``; nulls come
    first.  ``weight`` defaults to 1, which makes ``out + 1`` the row number.
    Rows tied on the whole order get offsets in an arbitrary order among
    themselves, as any row number does.  ``buckets`` defaults to the session's
    number of shuffle partitions.
    """
    partition_by = list(partition_by or [])
    weight = F.lit(1) if weight is None else weight
    bucketed = with_buckets(df.withColumn("_w", weight.cast("bigint")), [*partition_by, *order_by], buckets)
    keys = [*partition_by, "_bucket"]

    before = Window.partitionBy(*partition_by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = bucketed.groupBy(*keys).agg(F.sum("_w").alias("_total"))
    bases = totals.select(
        *(F.col(k).alias(f"_key_{k}") for k in keys), F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base")
    )

    within = Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = bucketed.withColumn("_incl", F.sum("_w").over(within))
    same = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys]
    return (
        placed.join(bases, same)
        .withColumn(out, (F.col("_base") + F.col("_incl") - F.col("_w")).cast("bigint"))
        .drop("_base", "_incl", "_w", "_bucket", *(f"_key_{k}" for k in keys))
    )


def row_number_gapless(
    df: DataFrame,
    order_by: list[str | Column],
    partition_by: list[str] | None = None,
    out: str = "row_number",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``out`` = 1, 2, ... along ``order_by`` within ``partition_by``, without gaps."""
    numbered = running_offset(df, order_by, partition_by=partition_by, out="_rn0", buckets=buckets)
    return numbered.withColumn(out, F.col("_rn0") + 1).drop("_rn0")
