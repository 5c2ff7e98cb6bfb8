"""Bucketed running offsets against a brute-force running sum."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lexiscan.operators.ordering import row_number_gapless, running_offset, with_buckets


def test_running_offset_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 3), rng.randint(0, 50), i, rng.randint(0, 4)) for i in range(300)]
    df = spark.createDataFrame(rows, "p int, k bigint, id bigint, w bigint").repartition(7)
    got = running_offset(
        df, ["k", "id"], weight=F.col("w"), partition_by=["p"], out="off", buckets=30
    )
    result = {r["id"]: r["off"] for r in got.collect()}
    expected = {}
    for p in range(4):
        total = 0
        for _, k, i, w in sorted((r for r in rows if r[0] == p), key=lambda r: (r[1], r[2])):
            expected[i] = total
            total += w
    assert result == expected


def test_row_numbers_have_no_gaps_with_a_hot_key(spark):
    rows = [(0 if i % 3 else 1, i) for i in range(200)]
    df = spark.createDataFrame(rows, "p int, k bigint")
    got = row_number_gapless(df, ["k"], partition_by=["p"], buckets=30)
    for p in (0, 1):
        numbers = sorted(r["row_number"] for r in got.where(F.col("p") == p).collect())
        assert numbers == list(range(1, len(numbers) + 1))


def test_null_bucket_keys_sort_first(spark):
    df = spark.createDataFrame([(None, 1), (5, 2), (3, 3)], "k bigint, id bigint")
    got = {r["id"]: r["row_number"] for r in row_number_gapless(df, ["k", "id"]).collect()}
    assert got == {1: 1, 3: 2, 2: 3}


def test_buckets_stay_even_with_an_outlier_and_a_burst(spark):
    one_early = spark.range(20_000).select(F.when(F.col("id") == 0, -(10**15)).otherwise(F.col("id")).alias("k"), "id")
    burst = spark.range(20_000).select(F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(7).alias("k"), "id")
    for df in (one_early, burst):
        largest = with_buckets(df, ["k", "id"], 20).groupBy("_bucket").count().agg(F.max("count")).first()[0]
        assert largest < 3 * 20_000 / 20
