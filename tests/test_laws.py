"""Laws the jobs must satisfy, checked on the sample tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from lexiscan.operators import articles as ar
from lexiscan.operators import lexicon as lx
from lexiscan.operators import post_stats as ps
from lexiscan.operators import posts as po
from lexiscan.operators import terms as tm
from lexiscan.sources import readers as rd


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_bag_counts_add_up_to_token_counts(spark, root):
    tweets = rd.tweets(spark, root)
    bag = po.bag_of_words(tweets).groupBy("tweet_id").agg(F.sum("n").alias("s"))
    tokens = po.post_token_rows(tweets).groupBy("tweet_id").count()
    assert rows_of(bag) == rows_of(tokens)


def test_deliveries_add_up_to_rows(spark, root):
    tweets = rd.tweets(spark, root)
    assert po.tweet_dedup(tweets).agg(F.sum("deliveries")).first()[0] == tweets.count()


def test_hourly_posts_add_up_to_distinct_posts(spark, root):
    tweets = rd.tweets(spark, root)
    lexicon = lx.lexicon_load(rd.positive_lexicon(spark, root), rd.negative_lexicon(spark, root))
    hourly = ps.sentiment_hourly(tweets, lexicon)
    assert hourly.agg(F.sum("posts")).first()[0] == tweets.select("tweet_id").distinct().count()
    parts = hourly.select((F.col("positive") + F.col("negative") + F.col("neutral") + F.col("unscored") - F.col("posts")).alias("d"))
    assert {r["d"] for r in parts.collect()} == {0}


def test_per_query_corpora_add_up_to_the_corpus(spark, root):
    responses, terms = rd.news_responses(spark, root), rd.search_terms(spark, root)
    n = tm.idf_report(responses, terms).first()["totalDocuments"]
    per_query = ar.idf_by_query(responses, terms)
    sums = per_query.groupBy("term_id").agg(F.sum("totalDocuments").alias("s")).collect()
    assert {r["s"] for r in sums} == {n}


def test_repeating_a_response_leaves_the_distinct_report_unchanged(spark, root):
    responses, terms = rd.news_responses(spark, root), rd.search_terms(spark, root)
    copy = responses.limit(3).withColumn("response_id", F.col("response_id") + 10**12).withColumn(
        "fetched_at", F.col("fetched_at") - F.expr("INTERVAL 1 DAY")
    )
    assert rows_of(ar.idf_report_dedup(responses, terms)) == rows_of(ar.idf_report_dedup(responses.unionByName(copy), terms))
