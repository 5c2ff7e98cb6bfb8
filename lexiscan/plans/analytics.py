"""Jobs of ``(spark, root)`` for the post, word-list, annotation, news, sketch
and graph analytics.  Each reads its inputs from ``root`` with declared
schemas and returns a lazy DataFrame (graph jobs run their rounds eagerly)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiscan.operators import annotations as an
from lexiscan.operators import approx as ap
from lexiscan.operators import articles as ar
from lexiscan.operators import graphs as gr
from lexiscan.operators import lexicon as lx
from lexiscan.operators import models as md
from lexiscan.operators import post_stats as ps
from lexiscan.operators import posts as po
from lexiscan.operators import related as rl
from lexiscan.operators import sentiment as st
from lexiscan.sources import readers as rd
from lexiscan.sources.sinks import land


def _lexicon(spark: SparkSession, root: str) -> DataFrame:
    return lx.lexicon_load(rd.positive_lexicon(spark, root), rd.negative_lexicon(spark, root))


# Word lists -----------------------------------------------------------------


def lexicon_load_job(spark: SparkSession, root: str) -> DataFrame:
    return _lexicon(spark, root)


def lexicon_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return lx.lexicon_conflicts(rd.positive_lexicon(spark, root), rd.negative_lexicon(spark, root))


def lexicon_dead_entries_job(spark: SparkSession, root: str) -> DataFrame:
    return lx.lexicon_dead_entries(rd.positive_lexicon(spark, root), rd.negative_lexicon(spark, root))


def lexicon_validation_job(spark: SparkSession, root: str) -> DataFrame:
    return lx.lexicon_validation(rd.positive_lexicon(spark, root), rd.negative_lexicon(spark, root))


def lexicon_hit_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return ps.lexicon_hit_counts(rd.tweets(spark, root), _lexicon(spark, root))


# Posts --------------------------------------------------------------------------


def post_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    return po.post_token_rows(rd.tweets(spark, root))


def bag_of_words_job(spark: SparkSession, root: str) -> DataFrame:
    return po.bag_of_words(rd.tweets(spark, root))


def tweet_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    return po.tweet_dedup(rd.tweets(spark, root))


def tweet_quarantine_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return land(ps.tweet_quarantine(rd.tweets(spark, root), rd.accounts(spark, root)), "tweet_quarantine", output)


def sentiment_hourly_job(spark: SparkSession, root: str) -> DataFrame:
    return ps.sentiment_hourly(rd.tweets(spark, root), _lexicon(spark, root))


def sentiment_by_account_job(spark: SparkSession, root: str) -> DataFrame:
    return ps.sentiment_by_account(rd.tweets(spark, root), rd.accounts(spark, root), _lexicon(spark, root))


def sentiment_by_lang_job(spark: SparkSession, root: str) -> DataFrame:
    return ps.sentiment_by_lang(rd.tweets(spark, root), _lexicon(spark, root))


def top_words_job(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    return ps.top_words(rd.tweets(spark, root), k)


def top_words_by_polarity_job(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return ps.top_words_by_polarity(rd.tweets(spark, root), _lexicon(spark, root), k)


def hashtag_trends_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return ps.hashtag_trends(rd.tweets(spark, root), k)


def late_arrivals_job(spark: SparkSession, root: str) -> DataFrame:
    return ps.late_arrivals(rd.tweets(spark, root))


def retweet_share_job(spark: SparkSession, root: str) -> DataFrame:
    return ps.retweet_share(rd.tweets(spark, root))


def account_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return ps.account_activity(rd.tweets(spark, root))


def orphan_posts_job(spark: SparkSession, root: str) -> DataFrame:
    return ps.orphan_posts(rd.tweets(spark, root), rd.accounts(spark, root))


def hashtag_sentiment_job(spark: SparkSession, root: str) -> DataFrame:
    return ps.hashtag_sentiment(rd.tweets(spark, root), _lexicon(spark, root))


def sentiment_by_source_app_job(spark: SparkSession, root: str) -> DataFrame:
    return ps.sentiment_by_source_app(rd.tweets(spark, root), _lexicon(spark, root))


def term_sentiment_job(spark: SparkSession, root: str) -> DataFrame:
    return ar.term_sentiment(rd.news_responses(spark, root), rd.search_terms(spark, root), _lexicon(spark, root))


def hashtag_news_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return ar.hashtag_news_coverage(rd.tweets(spark, root), rd.news_responses(spark, root))


def emerging_words_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return ps.emerging_words(rd.tweets(spark, root), k)


def article_phrases_job(spark: SparkSession, root: str) -> DataFrame:
    return ar.article_phrases(rd.news_responses(spark, root))


def related_articles_job(spark: SparkSession, root: str) -> DataFrame:
    return rl.related_articles(rd.news_responses(spark, root))


def post_length_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return ps.post_length_stats(rd.tweets(spark, root))


def tweet_term_idf_job(spark: SparkSession, root: str) -> DataFrame:
    return ps.tweet_term_idf(rd.tweets(spark, root), rd.search_terms(spark, root))


def tweet_sentiment_table_job(spark: SparkSession, root: str) -> DataFrame:
    """The keyed sentiment table computed in one batch over the whole tweets table."""
    return st.sentiment_table(rd.tweets(spark, root), _lexicon(spark, root))


# Annotations --------------------------------------------------------------------


def annotation_consensus_job(spark: SparkSession, root: str) -> DataFrame:
    return an.consensus(rd.tweet_annotations(spark, root))


def annotator_agreement_job(spark: SparkSession, root: str) -> DataFrame:
    return an.annotator_agreement(rd.tweet_annotations(spark, root))


def lexicon_vs_annotation_agreement_job(spark: SparkSession, root: str) -> DataFrame:
    return an.lexicon_vs_annotation(rd.tweets(spark, root), rd.tweet_annotations(spark, root), _lexicon(spark, root))


def label_word_association_job(spark: SparkSession, root: str) -> DataFrame:
    return an.label_word_association(rd.tweets(spark, root), rd.tweet_annotations(spark, root))


# News ---------------------------------------------------------------------------


def article_quarantine_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    return land(ar.article_quarantine(rd.news_responses(spark, root)), "article_quarantine", output)


def response_validation_job(spark: SparkSession, root: str) -> DataFrame:
    return ar.response_validation(rd.news_responses(spark, root))


def news_query_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return ar.news_query_coverage(rd.news_responses(spark, root))


def article_revision_history_job(spark: SparkSession, root: str) -> DataFrame:
    return ar.article_revision_history(rd.news_responses(spark, root))


def idf_report_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    return ar.idf_report_dedup(rd.news_responses(spark, root), rd.search_terms(spark, root))


def term_daily_df_job(spark: SparkSession, root: str) -> DataFrame:
    return ar.term_daily_df(rd.news_responses(spark, root), rd.search_terms(spark, root))


def term_df_by_source_job(spark: SparkSession, root: str) -> DataFrame:
    return ar.term_df_by_source(rd.news_responses(spark, root), rd.search_terms(spark, root))


def term_cooccurrence_job(spark: SparkSession, root: str) -> DataFrame:
    return ar.term_cooccurrence(rd.news_responses(spark, root), rd.search_terms(spark, root))


def corpus_vocabulary_idf_job(spark: SparkSession, root: str) -> DataFrame:
    return ar.corpus_vocabulary_idf(rd.news_responses(spark, root))


def idf_by_query_job(spark: SparkSession, root: str) -> DataFrame:
    return ar.idf_by_query(rd.news_responses(spark, root), rd.search_terms(spark, root))


def article_sentiment_job(spark: SparkSession, root: str) -> DataFrame:
    return ar.article_sentiment(rd.news_responses(spark, root), _lexicon(spark, root))


# Sketches and sampling ----------------------------------------------------------


def approx_distinct_authors_per_day_job(spark: SparkSession, root: str) -> DataFrame:
    return ap.approx_distinct_authors_per_day(rd.tweets(spark, root))


def approx_heavy_hitter_words_job(spark: SparkSession, root: str) -> DataFrame:
    return ap.approx_heavy_hitter_words(rd.tweets(spark, root))


def approx_token_count_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return ap.approx_token_count_quantiles(rd.tweets(spark, root))


def sampled_polarity_shares_job(spark: SparkSession, root: str, fraction: float = 0.05, seed: int = 7) -> DataFrame:
    return ap.sampled_polarity_shares(rd.tweets(spark, root), _lexicon(spark, root), fraction, seed)


# Graphs -------------------------------------------------------------------------


def thread_roots_job(spark: SparkSession, root: str) -> DataFrame:
    return gr.thread_roots(rd.tweets(spark, root))


def thread_sizes_job(spark: SparkSession, root: str) -> DataFrame:
    return gr.thread_sizes(rd.tweets(spark, root))


def repost_cascades_job(spark: SparkSession, root: str) -> DataFrame:
    return gr.repost_cascades(rd.tweets(spark, root))


def mention_graph_rank_job(spark: SparkSession, root: str) -> DataFrame:
    return gr.mention_graph_rank(spark, rd.tweets(spark, root))


# Models -------------------------------------------------------------------------


def label_trained_sentiment_job(spark: SparkSession, root: str) -> DataFrame:
    return md.label_trained_sentiment(rd.tweets(spark, root), rd.tweet_annotations(spark, root), _lexicon(spark, root))


def article_topic_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    return md.article_topic_clusters(rd.news_responses(spark, root))
