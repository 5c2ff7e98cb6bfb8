"""Streaming jobs: many micro-batches, a restart, and the batch result to match."""

from __future__ import annotations

import datetime as dt

from conftest import rows_of
from pyspark.sql import functions as F

from lexiscan.operators import lexicon as lx
from lexiscan.operators import sentiment as st
from lexiscan.sources import schemas
from lexiscan.streaming import jobs, state

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def _rows():
    # Posts made up for the test: copies, late deliveries, odd texts and tags.
    texts = ["good day", "bad day", None, "a", "good bad", "12345", "so good", "RT @x: bad"]
    rows = []
    for i in range(48):
        created = T0 + dt.timedelta(minutes=20 * i)
        late = dt.timedelta(hours=4) if i % 11 == 0 else dt.timedelta(minutes=1)
        tags = ["Canada", "news"] if i % 3 == 0 else (["canada", ""] if i % 3 == 1 else [])
        row = (i, created, created + late, i % 4, f"user{i % 4}", texts[i % len(texts)], "en", "app",
               None, None, tags, 0, 0, None)
        rows.append(row)
        if i % 5 == 0:
            rows.append(row)
    return rows


def _write_parts(spark, rows, folder, parts, first=0):
    size = (len(rows) + parts - 1) // parts
    # Deal the rows out of receive order: lateness depends on a row's own times only.
    mixed = sorted(rows, key=lambda r: (r[0] * 31 % 17, r[2]))
    for p in range(parts):
        chunk = mixed[p * size:(p + 1) * size]
        spark.createDataFrame(chunk, schemas.TWEETS).coalesce(1).write.parquet(f"{folder}/part{first + p:02d}")


def _lexicon(spark):
    pos = spark.createDataFrame([("good", 1)], "word string, line_no bigint")
    neg = spark.createDataFrame([("bad", 1)], "word string, line_no bigint")
    return lx.lexicon_load(pos, neg)


def _two_runs(spark, scratch, run):
    rows = _rows()
    half = len(rows) // 2
    src = f"{scratch}/in"
    _write_parts(spark, rows[:half], f"{src}", 3)
    run(f"{src}/*")
    _write_parts(spark, rows[half:], src, 3, first=3)
    return run(f"{src}/*"), spark.createDataFrame(rows, schemas.TWEETS)


def test_sentiment_stream_matches_batch_after_restart(spark, scratch):
    lex = _lexicon(spark)
    out = f"{scratch}/out"

    def run(path):
        return jobs.sentiment_stream(spark, path, lex, out, max_files_per_trigger=1)

    streamed, tweets = _two_runs(spark, scratch, run)
    batch = st.post_sentiment(tweets, lex, ["received_at"]).select(
        "tweet_id", "received_at", "positive_count", "negative_count", "polarity"
    )
    assert rows_of(streamed) == rows_of(batch)


def test_account_stream_matches_batch(spark, scratch):
    lex = _lexicon(spark)
    out = f"{scratch}/out"
    streamed, tweets = _two_runs(
        spark, scratch, lambda p: jobs.account_sentiment_stream(spark, p, lex, out, max_files_per_trigger=1)
    )
    scored = st.post_sentiment(tweets, lex, ["user_id"])
    batch = st.polarity_counts(scored, ["user_id"])
    assert rows_of(streamed) == rows_of(batch.select(*streamed.columns))


def test_window_stream_ignores_late_deliveries(spark, scratch):
    lex = _lexicon(spark)
    out = f"{scratch}/out"
    streamed, tweets = _two_runs(
        spark, scratch, lambda p: jobs.sentiment_stream_windows(spark, p, lex, out, max_files_per_trigger=1)
    )
    got = {r["window_start"]: r["posts"] for r in streamed.collect()}
    kept = {}
    for r in tweets.dropDuplicates(["tweet_id"]).collect():
        start = r["created_at"].replace(minute=0, second=0, microsecond=0)
        if r["received_at"] <= start + dt.timedelta(hours=3):
            kept[start] = kept.get(start, 0) + 1
    assert got == kept


def test_hashtag_stream_matches_batch_counts(spark, scratch):
    out = f"{scratch}/out"
    streamed, tweets = _two_runs(
        spark, scratch, lambda p: jobs.trending_hashtags_stream(spark, p, out, max_files_per_trigger=1)
    )
    expected = {}
    for r in tweets.dropDuplicates(["tweet_id"]).collect():
        tags = {t.lower() for t in r["hashtags"] if t}
        c = r["created_at"]
        base = c.replace(minute=(c.minute // 15) * 15, second=0, microsecond=0)
        for k in range(4):
            start = base - dt.timedelta(minutes=15 * k)
            if r["received_at"] <= start + dt.timedelta(hours=3):
                for t in tags:
                    expected[(start, t)] = expected.get((start, t), 0) + 1
    got = {(r["window_start"], r["hashtag"]): r["posts"] for r in streamed.collect()}
    assert got == expected


def _responses(spark, folder, first_id, count, parts):
    # News responses made up for the test: repeated urls, null elements, failures.
    def art(i, j):
        text = "Canada harbour news" if (i + j) % 3 == 0 else "markets and ferry strike"
        return {"source": {"id": None, "name": f"S{j % 2}"}, "author": None, "title": f"t{i}-{j}",
                "description": None, "url": f"u{(i * 7 + j) % 11}", "url_to_image": None,
                "published_at": None, "content": text}
    rows = []
    for i in range(first_id, first_id + count):
        status = "error" if i % 7 == 0 else "ok"
        arts = None if status == "error" else [art(i, j) if j != 1 else None for j in range(i % 4)]
        rows.append((i, T0 + dt.timedelta(hours=(i * 5) % 17), "q", status, 3, arts))
    size = (count + parts - 1) // parts
    for p in range(parts):
        chunk = rows[p * size:(p + 1) * size]
        spark.createDataFrame(chunk, schemas.NEWS_RESPONSES).coalesce(1).write.parquet(
            f"{folder}/part{first_id:03d}-{p:02d}"
        )
    return rows


def test_news_streams_match_batch_after_restart(spark, scratch):
    from lexiscan.operators import articles as ar

    src, out, alerts_out = f"{scratch}/in", f"{scratch}/out", f"{scratch}/alerts"
    terms = spark.createDataFrame(
        [(1, "Canada", T0), (2, "ferry strike", T0), (3, "  ", T0)], schemas.SEARCH_TERMS
    )
    rows = _responses(spark, src, 1, 12, 3)
    jobs.news_stream_ingest(spark, f"{src}/*", out, max_files_per_trigger=1)
    jobs.term_alert_stream(spark, f"{src}/*", terms, alerts_out, max_files_per_trigger=1)
    rows += _responses(spark, src, 13, 12, 3)
    articles = jobs.news_stream_ingest(spark, f"{src}/*", out, max_files_per_trigger=1)
    alerts = jobs.term_alert_stream(spark, f"{src}/*", terms, alerts_out, max_files_per_trigger=1)

    responses = spark.createDataFrame(rows, schemas.NEWS_RESPONSES)
    assert rows_of(articles) == rows_of(ar.article_table(responses))
    quarantine = spark.read.parquet(f"{out}/quarantine").select("response_id", "status")
    assert rows_of(quarantine) == rows_of(ar.response_quarantine(responses))

    expected = {}
    for rid, fetched, _, _, _, arts in rows:
        for a in arts or []:
            if a is None:
                continue
            body = f"{a['content']} null {a['title']}".lower()
            for tid, q in [(1, "canada"), (2, "ferry strike")]:
                if q in body:
                    key = (tid, a["url"])
                    expected[key] = min(expected.get(key, (fetched, rid)), (fetched, rid))
    got = {(r["term_id"], r["url"]): (r["first_fetched_at"], r["response_id"]) for r in alerts.collect()}
    assert got == expected


def test_windowed_streams_count_all_punctual_posts_of_the_sample(spark, scratch, data_dir):
    tweets = spark.read.parquet(f"{data_dir}/sf0.001/tweets.parquet")
    tweets.repartition(4, "received_at").write.parquet(f"{scratch}/in")
    hour = F.expr("timestamp_micros(unix_micros(created_at) div 3600000000 * 3600000000)")
    punctual = tweets.where(F.col("received_at") <= hour + F.expr("INTERVAL 3 HOURS"))
    hourly = jobs.sentiment_stream_windows(spark, f"{scratch}/in", _lexicon(spark), f"{scratch}/hours", max_files_per_trigger=1)
    assert hourly.agg(F.sum("posts")).first()[0] == punctual.select("tweet_id").distinct().count()
    split = jobs.trending_hashtags_stream(spark, f"{scratch}/in", f"{scratch}/split", max_files_per_trigger=1)
    whole = jobs.trending_hashtags_stream(spark, f"{scratch}/in", f"{scratch}/whole")
    assert rows_of(split) == rows_of(whole)


def test_a_replayed_batch_finds_the_same_rows(spark, scratch):
    rows = lambda *ids: spark.createDataFrame([(i, T0) for i in ids], "id bigint, at timestamp")
    root = f"{scratch}/seen"
    fresh = lambda batch, n: sorted(r["id"] for r in state.remember(state.unseen(batch, root, n, ["id"], "at"), root, n).collect())
    assert fresh(rows(1, 2, 2), 0) == [1, 2]
    assert fresh(rows(2, 3), 1) == [3]
    assert fresh(rows(2, 3), 1) == [3]
    assert fresh(rows(1, 3, 4), 2) == [4]
