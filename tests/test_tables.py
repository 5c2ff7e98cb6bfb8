"""Keyed merges, partition backfills and ingestion reruns."""

from __future__ import annotations

import datetime as dt


from conftest import rows_of
from lexiscan.operators import lexicon as lx
from lexiscan.plans import tables as tb
from lexiscan.sources import schemas

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _tweets(spark, rows):
    full = [
        (i, T0 + dt.timedelta(days=d), T0 + dt.timedelta(days=d, minutes=1), i % 2, "h", text, "en", "app",
         None, None, [], 0, 0, None)
        for i, d, text in rows
    ]
    return spark.createDataFrame(full, schemas.TWEETS)


def _lexicon(spark):
    pos = spark.createDataFrame([("good", 1)], "word string, line_no bigint")
    neg = spark.createDataFrame([("bad", 1)], "word string, line_no bigint")
    return lx.lexicon_load(pos, neg)


# Posts made up for the test.
BATCH_A = [(1, 0, "good day"), (2, 0, "bad day"), (3, 1, None)]
BATCH_B = [(2, 0, "bad day"), (4, 1, "good and bad"), (5, 2, "x")]


def test_sentiment_merge_is_idempotent_and_order_free(spark, scratch):
    lex = _lexicon(spark)
    a, b = _tweets(spark, BATCH_A), _tweets(spark, BATCH_B)
    tb.merge_sentiment(spark, f"{scratch}/ab", a, lex)
    tb.merge_sentiment(spark, f"{scratch}/ab", b, lex)
    ab = tb.merge_sentiment(spark, f"{scratch}/ab", a, lex)
    tb.merge_sentiment(spark, f"{scratch}/ba", b, lex)
    ba = tb.merge_sentiment(spark, f"{scratch}/ba", a, lex)
    assert rows_of(ab) == rows_of(ba)
    assert ab.count() == 5 and ab.select("tweet_id").distinct().count() == 5
    polarity = {r["tweet_id"]: r["polarity"] for r in ab.collect()}
    assert polarity == {1: "Positive", 2: "Negative", 3: None, 4: "Neutral", 5: None}


def _responses(spark, rows):
    def art(url, title):
        return {"source": {"id": None, "name": "S"}, "author": None, "title": title, "description": None,
                "url": url, "url_to_image": None, "published_at": None, "content": "c"}
    data = [(rid, T0 + dt.timedelta(hours=h), "q", "ok", len(arts), [art(u, t) for u, t in arts]) for rid, h, arts in rows]
    return spark.createDataFrame(data, schemas.NEWS_RESPONSES)


def test_catalog_merge_keeps_latest_version_and_counts_once(spark, scratch):
    first = _responses(spark, [(1, 0, [("u1", "old"), ("u2", "x")])])
    second = _responses(spark, [(2, 5, [("u1", "new"), ("u1", "newer")])])
    tb.merge_catalog(spark, f"{scratch}/c1", first)
    tb.merge_catalog(spark, f"{scratch}/c1", second)
    c1 = tb.merge_catalog(spark, f"{scratch}/c1", first)
    tb.merge_catalog(spark, f"{scratch}/c2", second)
    c2 = tb.merge_catalog(spark, f"{scratch}/c2", first)
    assert rows_of(c1) == rows_of(c2)
    rows = {r["url"]: r for r in c1.collect()}
    assert rows["u1"]["title"] == "new" and rows["u1"]["times_seen"] == 3
    assert rows["u2"]["times_seen"] == 1


def test_backfill_overwrites_only_chosen_dates(spark, scratch):
    lex = _lexicon(spark)
    path = f"{scratch}/table"
    tb.sentiment_backfill(spark, _tweets(spark, BATCH_A + [(4, 1, "good")]), lex, path)
    changed = _tweets(spark, [(1, 0, "bad bad"), (4, 1, "bad")])
    out = tb.sentiment_backfill(spark, changed, lex, path, dates=[dt.date(2026, 3, 1)])
    assert [(r["created_date"], r["posts"], r["negative"]) for r in out.collect()] == [(dt.date(2026, 3, 1), 1, 1)]
    table = {r["tweet_id"]: r["polarity"] for r in spark.read.parquet(path).collect()}
    assert table == {1: "Negative", 3: None, 4: "Positive"}


def test_tweet_ingest_rerun_gives_same_table(spark, scratch):
    src = f"{scratch}/raw.json"
    _tweets(spark, BATCH_A + BATCH_A + [(6, 2, "")]).write.json(src)
    first = rows_of(tb.tweet_ingest(spark, src, f"{scratch}/out", fmt="json"))
    second = rows_of(tb.tweet_ingest(spark, src, f"{scratch}/out", fmt="json"))
    assert first == second
    assert sorted(r[0] for r in first) == [1, 2, 6]
    quarantine = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    assert [(r["tweet_id"], r["reason"]) for r in quarantine] == [(3, "null_text")]
