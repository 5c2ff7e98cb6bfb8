"""Term statistics on a hand-built news fixture with odd responses."""

from __future__ import annotations

import datetime as dt
import random

from conftest import rows_of
from lexiscan.operators import terms as tm
from lexiscan.sources import schemas

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def _article(content, description, title, url=None):
    return {
        "source": {"id": None, "name": "Daily"},
        "author": None,
        "title": title,
        "description": description,
        "url": url,
        "url_to_image": None,
        "published_at": None,
        "content": content,
    }


def responses(spark):
    # News responses made up for the test, including failed and empty pages.
    rows = [
        (1, T0, "q", "ok", 3, [
            _article("Canada's Canadair jets", None, "Canada"),
            _article("Markets rose.", "Business news", "Daily"),
            _article("2020: study at Dalhousie", "University of Halifax", "Canada!"),
        ]),
        (2, T0 + dt.timedelta(hours=1), "q", "ok", 4, [
            _article("Canada", "Canada", "wins again"),
            None,
            _article("Agribusiness grows", "", "Farms"),
            _article(None, None, None),
        ]),
        (3, T0 + dt.timedelta(hours=2), "q", "ok", 0, []),
        (4, T0 + dt.timedelta(hours=3), "q", "error", None, None),
    ]
    return spark.createDataFrame(rows, schemas.NEWS_RESPONSES)


def terms(spark, words):
    return spark.createDataFrame(
        [(i + 1, w, T0) for i, w in enumerate(words)], schemas.SEARCH_TERMS
    )


def test_idf_report_fixture(spark):
    t = terms(spark, ["Canada", "Halifax", "University", "Dalhousie University", "Business", "Ottawa", "  ", "CANADA"])
    got = rows_of(tm.idf_report(responses(spark), t))
    assert got == [
        (1, 7, "canada", 3, 2.0, 0.3),
        (2, 7, "halifax", 1, 7.0, 0.84),
        (3, 7, "university", 1, 7.0, 0.84),
        (4, 7, "dalhousie university", 1, 7.0, 0.84),
        (5, 7, "business", 2, 3.0, 0.47),
        (6, 7, "ottawa", 0, None, None),
    ]


def test_frequency_report_fixture(spark):
    got = rows_of(tm.frequency_report(responses(spark), "Canada", buckets=20))
    assert got == [(0, 1, 3.0, 6.0), (2, 2, 1.0, 8.0), (3, 3, 2.0, 4.0)]


def test_top_article_fixture_takes_the_earliest_of_a_tie(spark):
    got = tm.top_article_report(responses(spark), "Canada").collect()
    assert len(got) == 1
    row = got[0]
    assert (row["article_id"], row["articleNumber"], row["rel"]) == (0, 1, 0.5)
    assert (row["content"], row["description"], row["title"]) == ("Canada's Canadair jets", None, "Canada")


def test_top_article_without_match_is_empty(spark):
    assert tm.top_article_report(responses(spark), "Ottawa").count() == 0


def test_matches_count_equals_document_frequency(spark):
    t = terms(spark, ["Canada", "Business", "a"])
    m = tm.term_matches(responses(spark), tm.kept_terms(t), buckets=20)
    per_term = {r["term_id"]: r["count"] for r in m.groupBy("term_id").count().collect()}
    dfs = {r["term_id"]: r["documentFrequency"] for r in tm.idf_report(responses(spark), t).collect()}
    assert per_term == {k: v for k, v in dfs.items() if v > 0}
    for term_id in per_term:
        numbers = sorted(r["articleNumber"] for r in m.where(m.term_id == term_id).collect())
        assert numbers == list(range(1, len(numbers) + 1))


def test_tf_idf_is_relative_frequency_times_idf(spark):
    t = terms(spark, ["Canada"])
    rows = {r["article_id"]: r for r in tm.tf_idf(responses(spark), t).collect()}
    assert rows[0]["tf"] == 0.5 and rows[0]["idf"] == 0.3 and abs(rows[0]["tf_idf"] - 0.15) < 1e-12
    assert abs(rows[2]["tf_idf"] - 0.0375) < 1e-12


def test_search_terms_validation(spark):
    t = terms(spark, ["Canada", "canada", "  ", "C++", "of  the", "Business "])
    got = {r["term_id"]: (r["normalized"], r["status"]) for r in tm.search_terms_validation(t).collect()}
    assert got == {
        1: ("canada", "ok"),
        2: ("canada", "repeat"),
        3: ("  ", "blank"),
        4: ("c++", "unmatchable"),
        5: ("of  the", "unmatchable"),
        6: ("business ", "ok"),
    }


def test_long_term_lists_match_like_short_ones(spark, monkeypatch):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abc") for _ in range(rng.randint(1, 6)))
    texts = [" ".join(word() for _ in range(rng.randint(0, 40))) for _ in range(60)] + [None, "", " abc"]
    terms = sorted({word() for _ in range(60)} | {f"{word()} {word()}" for _ in range(60)} | {"a+b.c", "zzzz", "abc d", "ab  c", "caé b"})
    bodies = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, body string")
    listed = spark.createDataFrame(list(enumerate(terms)), "term_id bigint, searchQuery string")
    monkeypatch.setattr(tm, "LONG_LIST", 10)
    monkeypatch.setattr(tm, "TERM_SLICE", 50)
    found = sorted((r.id, r.searchQuery) for r in tm.term_match(bodies, listed).collect())
    assert found == sorted((i, t) for i, text in enumerate(texts) for t in terms if text and t in text)


def test_top_article_keeps_text_out_of_the_match(spark):
    plan = tm.top_article_report(responses(spark), "Canada")._jdf.queryExecution().optimizedPlan().toString()
    assert "contains" not in plan and plan.count("articles#") >= 1  # the match is behind; one page is read for its text
