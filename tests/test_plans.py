"""Physical-plan properties that matter at scale, checked on the sample tables."""

from __future__ import annotations

import re

import pytest

from lexiscan.operators import articles
from lexiscan.operators import lexicon as lx
from lexiscan.operators import post_stats
from lexiscan.operators import sentiment as st
from lexiscan.operators import terms as tm
from lexiscan.plans import analytics, reports
from lexiscan.sources import readers as rd


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_report_scan_reads_only_needed_columns(spark, root):
    lexicon = lx.lexicon_load(rd.positive_lexicon(spark, root), rd.negative_lexicon(spark, root))
    plan = _plan(st.sentiment_report(rd.tweets(spark, root), lexicon))
    assert "ReadSchema: struct<tweet_id:bigint,received_at:timestamp,text:string>" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("job", [analytics.hashtag_trends_job, analytics.top_words_by_polarity_job, reports.top_articles_per_term_job])
def test_top_k_per_group_limits_before_the_shuffle(spark, root, job):
    assert "WindowGroupLimit" in _plan(job(spark, root))


def test_author_breakdown_combines_map_side(spark, root):
    plan = _plan(analytics.sentiment_by_account_job(spark, root))
    assert "partial_count" in plan and "BroadcastHashJoin" in plan


def test_term_match_broadcasts_the_terms_not_the_corpus(spark, root):
    plan = _plan(tm.idf_report(rd.news_responses(spark, root), rd.search_terms(spark, root)))
    assert "BroadcastNestedLoopJoin" in plan
    loop = plan[plan.index("BroadcastNestedLoopJoin"):]
    assert "BuildRight" in loop.splitlines()[0]


@pytest.mark.parametrize("job", [analytics.bag_of_words_job, analytics.top_words_job, analytics.lexicon_hit_counts_job])
def test_words_are_counted_within_the_post(spark, root, job):
    assert not re.search(r"keys=\[tweet_id#\d+L?, ", _plan(job(spark, root)))


def test_phrases_are_counted_within_the_article(spark, root, monkeypatch):
    plans = []
    monkeypatch.setattr(articles, "checkpoint", lambda df: plans.append(_plan(df)) or df)
    analytics.article_phrases_job(spark, root)
    assert plans and not re.search(r"keys=\[[^\]]*, url#", plans[0])


def test_emerging_words_bound_the_posts_of_a_task(spark, root, monkeypatch):
    monkeypatch.setattr(post_stats, "POSTS_PER_TASK", 10)
    tasks = rd.tweets(spark, root).count() // 10
    assert re.search(rf"hashpartitioning\(tweet_id#\d+L?, {tasks}\)", _plan(analytics.emerging_words_job(spark, root)))
