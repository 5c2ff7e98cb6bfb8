"""Changes to stored tables after the fact: erasing authors, and rescoring posts after a word-list update.

Both touch only the rows, partitions or posts concerned, and change nothing when run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscan.operators import annotations as an
from lexiscan.operators import lexicon as lx
from lexiscan.operators import sentiment as st
from lexiscan.operators.posts import distinct_posts, with_tokens
from lexiscan.plans import tables
from lexiscan.sources import readers as rd
from lexiscan.sources.sinks import materialize, replace_partitions, work_dir

# ---------------------------------------------------------------------------
# Erasing authors
# ---------------------------------------------------------------------------


def posts_to_erase(tweets: DataFrame, user_ids: DataFrame) -> DataFrame:
    """``tweet_id, user_id, reason`` of the posts by ``user_ids`` (``user_id``) and of all reposts that lead to them.

    Repost links are followed by pointer jumping: each round doubles the distance that a
    repost looks ahead, so a chain of n reposts takes about log2(n) rounds.  Links may form
    loops: the rounds end as soon as one finds nothing new, since a post n steps from an erased one
    implies others at every smaller distance.
    """
    posts = distinct_posts(tweets, ["tweet_id", "user_id", "retweet_of"])
    erased = user_ids.select("user_id").distinct().withColumn("_erased", F.lit(True))
    posts = materialize(posts.join(erased, "user_id", "left"), "posts")
    removed = materialize(posts.where("_erased").select("tweet_id"), "removed")
    ahead = posts.where("_erased is null and retweet_of is not null").select("tweet_id", F.col("retweet_of").alias("next"))
    while True:
        hit = removed.select(F.col("tweet_id").alias("next"), F.lit(True).alias("_hit"))
        looked = materialize(ahead.join(hit, "next", "left"), "looked")
        found = looked.where("_hit").select("tweet_id")
        if found.isEmpty():
            break
        removed = materialize(removed.unionByName(found), "removed")
        # A repost just found is where others stop; past any other they look twice as far.
        target = F.when(F.col("_hit"), F.col("tweet_id")).otherwise(F.col("next"))
        onward = looked.select(F.col("tweet_id").alias("next"), target.alias("_onward"))
        waiting = looked.where("_hit is null").select("tweet_id", "next")
        ahead = waiting.join(onward, "next").select("tweet_id", F.col("_onward").alias("next"))
    reason = F.when(F.col("_erased"), "author").otherwise("repost")
    return posts.join(removed, "tweet_id").select("tweet_id", "user_id", reason.alias("reason"))


def erase_authors(spark: SparkSession, tweets: DataFrame, user_ids: DataFrame, ingest_root: str, sentiment_path: str) -> DataFrame:
    """Delete the posts by ``user_ids``, and all reposts of them, from the stored tables.

    These are the clean posts and the quarantine under ``ingest_root`` and the sentiment table at
    ``sentiment_path``.  Only the days and tables that hold such a post are rewritten.  Returns the removed
    posts as ``tweet_id, user_id, reason``.
    """
    removed = materialize(posts_to_erase(tweets, user_ids), "erased")
    ids = removed.select("tweet_id")

    stored = spark.read.parquet(f"{ingest_root}/posts")
    days = [r[0] for r in stored.join(ids, "tweet_id").select("created_date").distinct().collect()]
    if days:
        kept = stored.where(F.col("created_date").isin(days)).join(ids, "tweet_id", "left_anti")
        replace_partitions(materialize(kept.select(*stored.columns), "kept"), f"{ingest_root}/posts", "created_date", days)

    quarantine = spark.read.parquet(f"{ingest_root}/quarantine")
    if not quarantine.join(ids, "tweet_id").isEmpty():
        kept = materialize(quarantine.join(ids, "tweet_id", "left_anti"), "kept")
        kept.write.mode("overwrite").parquet(f"{ingest_root}/quarantine")

    scores = tables.sentiment_scores(spark, sentiment_path)
    scores.delete(ids)
    scores.compact()
    return removed


def author_erasure_job(spark: SparkSession, root: str) -> DataFrame:
    """Fill the stored tables from the tweets, then erase all authors that have no account."""
    tweets = rd.tweets(spark, root)
    lexicon = lx.lexicon_load(rd.positive_lexicon(spark, root), rd.negative_lexicon(spark, root))
    ingested, sentiment = work_dir(spark, "tweet_ingest"), work_dir(spark, "sentiment")
    tables.tweet_ingest(spark, rd.table_path(root, "tweets"), ingested)
    tables.merge_sentiment(spark, sentiment, tweets, lexicon)
    gone = tweets.select("user_id").distinct().join(rd.accounts(spark, root).select("user_id"), "user_id", "left_anti")
    return erase_authors(spark, tweets, gone, ingested, sentiment)


# ---------------------------------------------------------------------------
# Updating the word lists
# ---------------------------------------------------------------------------


def suggested_words(tweets: DataFrame, annotations: DataFrame, lexicon: DataFrame, least: float = 1.0) -> DataFrame:
    """Words on neither list that human labels place clearly on one side: ``word, is_pos, is_neg``."""
    leaning = an.label_word_association(tweets, annotations).where(F.abs("log_odds") >= least)
    words = leaning.select(F.col("token").alias("word"), (F.col("log_odds") > 0).alias("is_pos"), (F.col("log_odds") < 0).alias("is_neg"))
    return words.join(lexicon, "word", "left_anti")


def update_lexicon(
    spark: SparkSession, tweets: DataFrame, lexicon: DataFrame, added: DataFrame, lexicon_path: str, sentiment_path: str
) -> DataFrame:
    """Save ``lexicon`` extended by ``added`` (both ``word, is_pos, is_neg``) and rescore the posts that hold an added word.

    All other rows of the sentiment table at ``sentiment_path`` stay as they are.  Returns the posts whose
    counts changed: ``tweet_id, positive_count, negative_count, old_polarity, new_polarity``.
    """
    both = lexicon.unionByName(added).groupBy("word").agg(F.bool_or("is_pos").alias("is_pos"), F.bool_or("is_neg").alias("is_neg"))
    both.write.mode("overwrite").parquet(lexicon_path)
    extended = spark.read.parquet(lexicon_path)

    posts = with_tokens(distinct_posts(tweets, ["tweet_id", "text"])).select("tweet_id", "tokens")
    holds = posts.select("tweet_id", F.explode("tokens").alias("word")).join(added, "word", "left_semi").select("tweet_id").distinct()
    scored = st.score_posts(posts.join(holds, "tweet_id", "left_semi"), extended)

    table = tables.sentiment_scores(spark, sentiment_path)
    stored = table.read()
    old = stored.select("tweet_id", *(F.col(c).alias(f"old_{c}") for c in ("positive_count", "negative_count", "polarity")))
    differs = "old_positive_count <> positive_count or old_negative_count <> negative_count"
    changed = materialize(
        scored.join(old, "tweet_id").where(differs).select(
            "tweet_id", "positive_count", "negative_count", "old_polarity", F.col("polarity").alias("new_polarity")
        ),
        "rescored",
    )
    fresh = changed.drop("old_polarity").withColumnRenamed("new_polarity", "polarity")
    table.put(stored.select("tweet_id", "user_id", "created_at").join(fresh, "tweet_id").select(*stored.columns))
    return changed


def lexicon_update_rescore_job(spark: SparkSession, root: str) -> DataFrame:
    """Score all posts with the given lists, extend these by the words that human labels suggest, and rescore."""
    tweets = rd.tweets(spark, root)
    lexicon = lx.lexicon_load(rd.positive_lexicon(spark, root), rd.negative_lexicon(spark, root))
    sentiment = work_dir(spark, "sentiment")
    tables.merge_sentiment(spark, sentiment, tweets, lexicon)
    added = materialize(suggested_words(tweets, rd.tweet_annotations(spark, root), lexicon), "suggested")
    return update_lexicon(spark, tweets, lexicon, added, work_dir(spark, "lexicon"), sentiment)
