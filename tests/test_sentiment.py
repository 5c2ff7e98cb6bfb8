"""The sentiment report and scoring on a hand-built fixture with odd rows."""

from __future__ import annotations

import datetime as dt


from conftest import rows_of, sort_key
from lexiscan.operators import lexicon as lx
from lexiscan.operators import sentiment as st
from lexiscan.sources import readers as rd

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)

# Posts made up for the test; the ids give the receive order.
POSTS = [
    (0, "good good good bad slow"),
    (1, "RT @fan: love it https://t.co/x1"),
    (2, None),
    (3, "a"),
    (4, "12345 !!"),
    (5, "Good day"),
    (6, "The GREAT CAT in Toronto"),
    (7, "envious"),
    (8, "well-known café"),
    (9, "greatThanks"),
    (10, ""),
    (11, "\U0001F600"),
]

EXPECTED = [
    (0, 1, "bad good slow", "[good]", "[bad, slow]", "Negative"),
    (1, 2, "co fan https it love t x", "[love]", None, "Positive"),
    (4, None, None, None, None, None),
    (5, 3, "Good day", None, None, "Neutral"),
    (6, 4, "CAT G in", None, None, "Neutral"),
    (7, 5, "envious", "[envious]", "[envious]", "Neutral"),
    (8, 6, "caf known well", "[well]", None, "Positive"),
    (9, 7, "great", "[great]", None, "Positive"),
    (11, None, None, None, None, None),
]


def _tweets(spark, rows, repeat=None):
    repeat = repeat or {}
    data = []
    for i, text in rows:
        for _ in range(repeat.get(i, 1)):
            data.append((i, T0 + dt.timedelta(minutes=i), text, i % 3))
    return spark.createDataFrame(data, "tweet_id bigint, received_at timestamp, text string, user_id bigint")


def _words(spark, words):
    return spark.createDataFrame([(w, i + 1) for i, w in enumerate(words)], "word string, line_no bigint")


def _lexicon(spark):
    pos = _words(spark, ["good", "great", "love", "envious", "well", "well-known", "good"])
    neg = _words(spark, ["bad", "slow", "envious"])
    return lx.lexicon_load(pos, neg)


def test_hand_fixture_report(spark):
    report = st.sentiment_report(_tweets(spark, POSTS), _lexicon(spark))
    assert rows_of(report) == sorted(EXPECTED, key=sort_key)


def test_numbering_spans_many_buckets_and_copies(spark):
    repeat = {1: 3, 4: 2, 7: 2}
    tweets = _tweets(spark, POSTS, repeat).repartition(5)
    report = st.sentiment_report(tweets, _lexicon(spark), buckets=20)
    rows = report.collect()
    assert len(rows) == 9 + 2 + 1 + 1
    numbers = sorted(r["tweetNumber"] for r in rows if r["tweetNumber"] is not None)
    assert numbers == list(range(1, len(numbers) + 1))
    by_post = {}
    for r in rows:
        by_post.setdefault(r["tweet_id"], []).append(r["tweetNumber"])
    assert sorted(by_post[1]) == [2, 3, 4]
    assert by_post[4] == [None, None]


def test_tie_at_128_is_neutral(spark):
    pos_words = [f"p{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(128)]
    neg_words = [f"n{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(128)]
    lexicon = lx.lexicon_load(_words(spark, pos_words), _words(spark, neg_words))
    tweets = _tweets(spark, [(0, " ".join(pos_words + neg_words))])
    assert st.sentiment_report(tweets, lexicon).first()["polarity"] == "Neutral"


def test_swapping_lists_swaps_labels(spark):
    tweets = _tweets(spark, POSTS)
    pos = _words(spark, ["good", "great", "love", "well"])
    neg = _words(spark, ["bad", "slow"])
    a = {r["tweet_id"]: r["polarity"] for r in st.sentiment_report(tweets, lx.lexicon_load(pos, neg)).collect()}
    b = {r["tweet_id"]: r["polarity"] for r in st.sentiment_report(tweets, lx.lexicon_load(neg, pos)).collect()}
    swap = {"Positive": "Negative", "Negative": "Positive", "Neutral": "Neutral", None: None}
    assert {k: swap[v] for k, v in a.items()} == b


def test_occurrence_counting_option(spark):
    tweets = _tweets(spark, POSTS)
    rows = {r["tweet_id"]: r for r in st.sentiment_by_occurrences(tweets, _lexicon(spark)).collect()}
    assert (rows[0]["pos_occurrences"], rows[0]["neg_occurrences"], rows[0]["polarity"]) == (3, 2, "Positive")
    assert 4 not in rows and 11 not in rows


def test_folded_report_matches_capitalised_words(spark):
    tweets = _tweets(spark, [(0, "Good day"), (1, "GOOD Bad")])
    rows = {r["tweet_id"]: r for r in st.sentiment_report(tweets, _lexicon(spark), fold_case=True).collect()}
    assert rows[0]["tweet"] == "day good" and rows[0]["polarity"] == "Positive"
    assert rows[1]["tweet"] == "bad good" and rows[1]["polarity"] == "Neutral"


def test_lexicon_load_is_verbatim_and_deduplicated(spark):
    pos = _words(spark, ["good", "good", " good", "Good", ""])
    neg = _words(spark, ["good", "bad"])
    rows = {r["word"]: (r["is_pos"], r["is_neg"]) for r in lx.lexicon_load(pos, neg).collect()}
    assert rows == {
        "good": (True, True),
        " good": (True, False),
        "Good": (True, False),
        "": (True, False),
        "bad": (False, True),
    }


def test_scoring_plan_stays_in_the_jvm_and_broadcasts_the_lists(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    tweets = rd.tweets(spark, root)
    lexicon = lx.lexicon_load(rd.positive_lexicon(spark, root), rd.negative_lexicon(spark, root))
    plan = st.sentiment_report(tweets, lexicon)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    # Pushed-down projection: the scan reads only the columns the report uses.
    assert "ReadSchema: struct<tweet_id:bigint,received_at:timestamp,text:string>" in plan
