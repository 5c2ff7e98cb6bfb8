"""Learned jobs: held-out accuracy and cluster coverage."""

from __future__ import annotations

import itertools
import os

from pyspark.sql import functions as F

from lexiscan.operators import annotations as an
from lexiscan.operators import articles as ar
from lexiscan.operators import lexicon as lx
from lexiscan.operators import models as md
from lexiscan.operators import sentiment as st
from lexiscan.sources import readers as rd
from lexiscan.sources import schemas


def test_classifier_beats_word_lists_on_held_out_posts(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    tweets, notes = rd.tweets(spark, root), rd.tweet_annotations(spark, root)
    lexicon = lx.lexicon_load(rd.positive_lexicon(spark, root), rd.negative_lexicon(spark, root))
    predicted = md.label_trained_sentiment(tweets, notes, lexicon)
    assert predicted.count() == tweets.select("tweet_id").distinct().count()
    labels = an.consensus(notes).where(F.col("label").isNotNull()).select("tweet_id", "label")
    held = labels.where(F.col("tweet_id") % 5 == 0)
    assert predicted.join(held, "tweet_id").where(F.col("in_training")).count() == 0
    model_acc = predicted.join(held, "tweet_id").select(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    lex = st.post_sentiment(tweets, lexicon).select("tweet_id", F.lower(F.coalesce("polarity", F.lit("Neutral"))).alias("p"))
    lex_acc = lex.join(held, "tweet_id").select(F.avg((F.col("p") == F.col("label")).cast("double"))).first()[0]
    assert model_acc >= lex_acc


def test_topic_clusters_cover_each_distinct_article_once(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    responses = rd.news_responses(spark, root)
    clusters = md.article_topic_clusters(responses, k=4)
    rows = clusters.collect()
    urls = [r["url"] for r in rows]
    assert len(urls) == len(set(urls)) == ar.distinct_bodies(responses).count()
    assert {r["topic"] for r in rows} <= set(range(4))
    assert all(len(r["topic_terms"]) == 5 for r in rows)


def test_topics_use_words_rarer_than_thousands_of_others(spark):
    # Articles made up for the test: 20,736 words stand in all four, the telling ones in two or one.
    common = " ".join(map("".join, itertools.product("bcdfghjklmnp", repeat=4)))
    telling = ["alpha beta", "alpha beta", "gamma delta", "gamma delta only"]
    articles = [{"url": f"u{i}", "title": "", "description": "", "content": f"{words} {common}"} for i, words in enumerate(telling)]
    page = spark.createDataFrame([{"response_id": 1, "status": "ok", "articles": articles}], schemas.NEWS_RESPONSES)
    rows = {r["url"]: r for r in md.article_topic_clusters(page, k=2, top_terms=3).collect()}
    assert rows["u0"]["topic"] == rows["u1"]["topic"] != rows["u2"]["topic"] == rows["u3"]["topic"]
    assert set(rows["u0"]["topic_terms"]) > {"alpha", "beta"}
    assert set(rows["u3"]["topic_terms"]) == {"gamma", "delta", "only"}
