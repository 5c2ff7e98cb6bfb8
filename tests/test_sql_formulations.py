"""Every job with an SQL formulation returns the same rows as DuckDB runs of it.

The SQL files live beside the operators; DuckDB reads the same Parquet tables
as views named after them.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from conftest import TABLES, normalize, sort_key
from lexiscan.operators import sql
from lexiscan.plans import analytics, blocks, reports, tables
from lexiscan.streaming import jobs as streams

JOBS = {
    "sentiment_report": reports.sentiment_report_job,
    "idf_report": reports.idf_report_job,
    "frequency_report": reports.frequency_report_job,
    "top_article_report": reports.top_article_report_job,
    "analysis_run": tables.analysis_run_job,
    "tweet_ingest": tables.tweet_ingest_job,
    "news_ingest": tables.news_ingest_job,
    "lexicon_load": analytics.lexicon_load_job,
    "tweet_sentiment_upsert": tables.tweet_sentiment_upsert_job,
    "article_catalog_merge": tables.article_catalog_merge_job,
    "sentiment_stream": streams.sentiment_stream_job,
    "news_stream_ingest": streams.news_stream_ingest_job,
    "sentiment_stream_windows": streams.sentiment_stream_windows_job,
    "trending_hashtags_stream": streams.trending_hashtags_stream_job,
    "sentiment_backfill_by_day": tables.sentiment_backfill_by_day_job,
    "post_tokens": analytics.post_tokens_job,
    "bag_of_words": analytics.bag_of_words_job,
    "term_matches": reports.term_matches_job,
    "tf_idf": reports.tf_idf_job,
    "top_article_by_count": reports.top_article_by_count_job,
    "sentiment_report_folded": reports.sentiment_report_folded_job,
    "sentiment_report_rt_token": reports.sentiment_report_rt_token_job,
    "sentiment_by_occurrences": reports.sentiment_by_occurrences_job,
    "lexicon_conflicts": analytics.lexicon_conflicts_job,
    "lexicon_dead_entries": analytics.lexicon_dead_entries_job,
    "lexicon_validation": analytics.lexicon_validation_job,
    "lexicon_hit_counts": analytics.lexicon_hit_counts_job,
    "tweet_quarantine": analytics.tweet_quarantine_job,
    "tweet_dedup": analytics.tweet_dedup_job,
    "sentiment_hourly": analytics.sentiment_hourly_job,
    "sentiment_by_account": analytics.sentiment_by_account_job,
    "sentiment_by_lang": analytics.sentiment_by_lang_job,
    "top_words": analytics.top_words_job,
    "top_words_by_polarity": analytics.top_words_by_polarity_job,
    "hashtag_trends": analytics.hashtag_trends_job,
    "late_arrivals": analytics.late_arrivals_job,
    "retweet_share": analytics.retweet_share_job,
    "account_activity": analytics.account_activity_job,
    "orphan_posts": analytics.orphan_posts_job,
    "idf_report_dedup": analytics.idf_report_dedup_job,
    "article_quarantine": analytics.article_quarantine_job,
    "response_validation": analytics.response_validation_job,
    "term_daily_df": analytics.term_daily_df_job,
    "term_df_by_source": analytics.term_df_by_source_job,
    "term_cooccurrence": analytics.term_cooccurrence_job,
    "corpus_vocabulary_idf": analytics.corpus_vocabulary_idf_job,
    "top_articles_per_term": reports.top_articles_per_term_job,
    "tf_idf_top_term_per_article": reports.tf_idf_top_term_per_article_job,
    "idf_by_query": analytics.idf_by_query_job,
    "news_query_coverage": analytics.news_query_coverage_job,
    "article_revision_history": analytics.article_revision_history_job,
    "article_sentiment": analytics.article_sentiment_job,
    "tweet_term_idf": analytics.tweet_term_idf_job,
    "post_length_stats": analytics.post_length_stats_job,
    "annotation_consensus": analytics.annotation_consensus_job,
    "lexicon_vs_annotation_agreement": analytics.lexicon_vs_annotation_agreement_job,
    "annotator_agreement": analytics.annotator_agreement_job,
    "label_word_association": analytics.label_word_association_job,
    "thread_roots": analytics.thread_roots_job,
    "thread_sizes": analytics.thread_sizes_job,
    "repost_cascades": analytics.repost_cascades_job,
    "mention_graph_rank": analytics.mention_graph_rank_job,
    "approx_distinct_authors_per_day": analytics.approx_distinct_authors_per_day_job,
    "approx_heavy_hitter_words": analytics.approx_heavy_hitter_words_job,
    "approx_token_count_quantiles": analytics.approx_token_count_quantiles_job,
    "sampled_polarity_shares": analytics.sampled_polarity_shares_job,
    "account_sentiment_stream": streams.account_sentiment_stream_job,
    "term_alert_stream": streams.term_alert_stream_job,
    "search_terms_validation": reports.search_terms_validation_job,
    "hashtag_sentiment": analytics.hashtag_sentiment_job,
    "sentiment_by_source_app": analytics.sentiment_by_source_app_job,
    "term_sentiment": analytics.term_sentiment_job,
    "label_trained_sentiment": analytics.label_trained_sentiment_job,
    "article_topic_clusters": analytics.article_topic_clusters_job,
    "post_scan": blocks.post_scan,
    "news_scan": blocks.news_scan,
    "csv_report_sink": blocks.csv_report_sink,
    "post_filter": blocks.post_filter,
    "article_unnest": blocks.article_unnest,
    "term_select": blocks.term_select,
    "csv_flatten": blocks.csv_flatten,
    "text_clean": blocks.text_clean,
    "retweet_strip": blocks.retweet_strip,
    "tokenize": blocks.tokenize,
    "article_text": blocks.article_text,
    "word_count": blocks.word_count_job,
    "term_occurrences": blocks.term_occurrences,
    "lexicon_match": blocks.lexicon_match,
    "term_match": blocks.term_match_job,
    "article_lookup": blocks.article_lookup,
    "corpus_count": blocks.corpus_count,
    "sentiment_counts": blocks.sentiment_counts,
    "document_frequency": blocks.document_frequency_job,
    "polarity": blocks.polarity,
    "idf": blocks.idf,
    "relative_frequency": blocks.relative_frequency,
    "post_number": blocks.post_number,
    "match_number": blocks.match_number,
    "top_match": blocks.top_match,
}


def _roots():
    base = os.environ["TEST_DATA_DIR"]
    found = [f"{base}/sf0.001"]
    if os.path.isdir(f"{base}/odd"):
        found.append(f"{base}/odd")
    return found


def _duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


@pytest.fixture(scope="module", params=_roots(), ids=lambda p: p.rsplit("/", 1)[-1])
def root(request):
    return request.param


@pytest.mark.parametrize("name", sql.available())
def test_job_matches_its_sql(spark, root, name):
    df = JOBS[name](spark, root)
    got = sorted((normalize(tuple(r)) for r in df.collect()), key=sort_key)
    res = _duck(root).execute(sql.load(name))
    names = [d[0].lower() for d in res.description]
    order = [names.index(c.lower()) for c in df.columns]
    want = sorted((normalize(tuple(r[i] for i in order)) for r in res.fetchall()), key=sort_key)
    assert got == want


def test_every_sql_file_has_a_job():
    assert set(sql.available()) <= set(JOBS)
