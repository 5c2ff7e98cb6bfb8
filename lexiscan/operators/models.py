"""Learned models: a sentiment classifier trained on human consensus labels and
topic clusters over the distinct-article corpus.

Both are ``pyspark.ml`` pipelines: features are built with DataFrame
expressions and the estimators fit on executors.  Only model parameters
(a shallow tree, the vocabulary and ``k`` centres over it) reach the driver.
"""

from __future__ import annotations

import heapq

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscan.functions.text import post_tokens
from lexiscan.operators.annotations import consensus
from lexiscan.operators.articles import distinct_bodies
from lexiscan.operators.posts import distinct_posts
from lexiscan.operators.sentiment import score_posts
from lexiscan.sources.sinks import checkpoint

LABEL_INDEX = {"positive": 0.0, "negative": 1.0, "neutral": 2.0}
#: Largest vocabulary size there is; the vocabulary is then as large as the number of words counted.
ALL_WORDS = (1 << 31) - 1


def _word_list_features(tweets: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per distinct post: word-list hit counts from the text under two tokenizations.

    ``diff`` uses the report's tokens (case kept, R/T tails removed);
    ``fdiff`` lower-cases and removes only ``RT`` markers, so capitalised and
    R/T-initial words still count.  Both are differences of distinct positive
    and negative hits (0 for posts without tokens).
    """
    posts = distinct_posts(tweets, ["tweet_id", "text"])
    text = F.col("text")
    strict = score_posts(
        posts.select("tweet_id", F.when(text.isNotNull(), post_tokens(text)).alias("tokens")), lexicon, words=False
    )
    folded = score_posts(
        posts.select("tweet_id", F.when(text.isNotNull(), post_tokens(text, rt_rule="token", fold_case=True)).alias("tokens")),
        lexicon,
        words=False,
    )

    def diff(df: DataFrame, name: str) -> DataFrame:
        hits = F.coalesce("positive_count", F.lit(0)) - F.coalesce("negative_count", F.lit(0))
        return df.select("tweet_id", hits.cast("double").alias(name))

    return diff(strict, "diff").join(diff(folded, "fdiff"), "tweet_id")


def label_trained_sentiment(
    tweets: DataFrame,
    annotations: DataFrame,
    lexicon: DataFrame,
    holdout_modulus: int = 5,
    seed: int = 7,
) -> DataFrame:
    """Predict ``positive``/``negative``/``neutral`` for every distinct post.

    Labels are the consensus labels; posts whose ``tweet_id`` is divisible by
    ``holdout_modulus`` are held out and never trained on.  Features are
    word-list hit counts computed from the post text (see
    :func:`_word_list_features`); a shallow decision tree learns where the
    label boundaries lie.  The same inputs and seed give the same predictions.
    Returns ``tweet_id, predicted, in_training``.
    """
    features = _word_list_features(tweets, lexicon)
    labels = consensus(annotations).where(F.col("label").isNotNull()).select("tweet_id", "label")
    index = F.create_map(*[x for k, v in LABEL_INDEX.items() for x in (F.lit(k), F.lit(v))])
    data = features.join(labels, "tweet_id", "left").withColumn("y", index[F.col("label")])
    in_training = F.col("y").isNotNull() & (F.col("tweet_id") % holdout_modulus != 0)
    # Narrow feature table, read by the fit and again by the predictions.
    data = checkpoint(data.withColumn("in_training", F.coalesce(in_training, F.lit(False))))

    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["fdiff", "diff"], outputCol="features"),
            DecisionTreeClassifier(labelCol="y", maxDepth=3, minInstancesPerNode=20, seed=seed),
        ]
    )
    model = pipeline.fit(data.where(F.col("in_training")))
    names = F.create_map(*[x for k, v in LABEL_INDEX.items() for x in (F.lit(v), F.lit(k))])
    return model.transform(data).select(
        "tweet_id", names[F.col("prediction")].alias("predicted"), "in_training"
    )


def article_topic_clusters(responses: DataFrame, k: int = 8, top_terms: int = 5, seed: int = 7) -> DataFrame:
    """Cluster distinct articles (one per url) into ``k`` topics by word content.

    Bodies are split into words, weighted by TF-IDF over all words of the
    corpus, L2-normalised and clustered with k-means.  Each
    article gets its ``topic`` and the topic's ``top_terms`` heaviest words.
    Returns ``url, topic, title, source_name, topic_terms``.
    """
    arts = distinct_bodies(responses, ["source_name"]).withColumn(
        "words", F.array_remove(F.split("body", " "), "")
    )
    pipeline = Pipeline(
        stages=[
            CountVectorizer(inputCol="words", outputCol="tf", vocabSize=ALL_WORDS, minDF=1.0),
            IDF(inputCol="tf", outputCol="tfidf"),
            Normalizer(inputCol="tfidf", outputCol="features"),
            KMeans(k=k, seed=seed, maxIter=30, featuresCol="features", predictionCol="topic"),
        ]
    )
    model = pipeline.fit(arts)
    vocab = model.stages[0].vocabulary
    centers = model.stages[-1].clusterCenters()
    terms = [
        (i, [vocab[j] for j in heapq.nsmallest(top_terms, range(len(c)), key=lambda j: -c[j])])
        for i, c in enumerate(centers)
    ]
    spark = responses.sparkSession
    topic_terms = spark.createDataFrame(terms, "topic int, topic_terms array<string>")
    return (
        model.transform(arts)
        .select("url", F.col("topic").cast("int"), "title", "source_name")
        .join(topic_terms, "topic", "left")
        .select("url", "topic", "title", "source_name", "topic_terms")
    )
