"""Erasing authors, word-list updates, emerging words and phrases, each against a plain version."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

from conftest import rows_of
from lexiscan.operators import articles as ar
from lexiscan.operators import post_stats as ps
from lexiscan.operators import sentiment as st
from lexiscan.plans import maintenance as mt
from lexiscan.plans import tables as tb
from lexiscan.sources import schemas

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _tweets(spark, rows):
    """Posts made up for the test, from ``(id, day, user, text, retweet_of)``; the first is delivered twice."""
    full = [
        (i, T0 + dt.timedelta(days=d), T0 + dt.timedelta(days=d, minutes=1), user, "h", text, "en", "app", of, None, [], 0, 0, None)
        for i, d, user, text, of in rows
    ]
    return spark.createDataFrame([*full, full[0]], schemas.TWEETS)


def _lexicon(spark):
    return spark.createDataFrame([("good", True, False), ("bad", False, True)], "word string, is_pos boolean, is_neg boolean")


def test_erased_posts_match_following_each_link(spark):
    rng = random.Random(6)
    rows = [(i, 0, rng.randint(1, 25), "t", rng.choice([None, rng.randint(0, 330)])) for i in range(300)]
    rows += [(1000 + i, 0, 99, "t", 1001 + i) for i in range(40)] + [(1040, 0, 3, "t", None)]  # a long chain to an erased author
    rows += [(2000, 0, 99, "t", 2001), (2001, 0, 99, "t", 2000), (2002, 0, 99, "t", 2002)]  # loops that lead nowhere
    rows += [(2003, 0, 99, "t", 2004), (2004, 0, 3, "t", 2003)]  # a loop through an erased author
    by_id = {r[0]: r for r in rows}

    def erased(i):
        seen = set()
        while i in by_id and i not in seen:
            if by_id[i][2] == 3:
                return True
            seen.add(i)
            i = by_id[i][4]
        return False

    expected = sorted((i, r[2], "author" if r[2] == 3 else "repost") for i, r in by_id.items() if erased(i))
    users = spark.createDataFrame([(3,), (3,), (77,)], "user_id bigint")
    found = mt.posts_to_erase(_tweets(spark, rows), users)
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_erasure_leaves_all_other_stored_rows(spark, scratch):
    rows = [(1, 0, 1, "good", None), (2, 0, 2, "bad", None), (3, 1, 2, "bad", None), (4, 1, 1, "RT bad", 2), (5, 2, 1, None, 3), (6, 2, 1, None, 1)]
    tweets = _tweets(spark, rows)
    tweets.write.parquet(f"{scratch}/raw")
    tb.tweet_ingest(spark, f"{scratch}/raw", f"{scratch}/in")
    tb.merge_sentiment(spark, f"{scratch}/s", tweets, _lexicon(spark))
    tables = {
        "posts": lambda: spark.read.parquet(f"{scratch}/in/posts"),
        "quarantine": lambda: spark.read.parquet(f"{scratch}/in/quarantine"),
        "sentiment": lambda: tb.sentiment_scores(spark, f"{scratch}/s").read(),
    }
    before = {name: rows_of(t()) for name, t in tables.items()}
    users = spark.createDataFrame([(2,)], "user_id bigint")
    for _ in range(2):  # the second run changes nothing
        removed = mt.erase_authors(spark, tweets, users, f"{scratch}/in", f"{scratch}/s")
        assert {r.tweet_id: r.reason for r in removed.collect()} == {2: "author", 3: "author", 4: "repost", 5: "repost"}
        for name, table in tables.items():
            assert rows_of(table()) == [r for r in before[name] if r[0] in (1, 6)]
        assert [n for n, _ in tb.sentiment_scores(spark, f"{scratch}/s").table.steps()] == [2]  # scores, deletion, then one base
    again = tb.merge_sentiment(spark, f"{scratch}/s", tweets, _lexicon(spark))
    assert {r.tweet_id for r in again.collect()} == {1, 6}  # erased posts do not come back


def test_updated_lexicon_gives_the_table_of_a_full_run(spark, scratch):
    texts = ["good day", "bad day", "Sunny day", "sunny good", "gloom gloom", "gloom sunny", None, "12", "day"]
    tweets = _tweets(spark, [(i, 0, 1, t, None) for i, t in enumerate(texts)])
    tb.merge_sentiment(spark, f"{scratch}/s", tweets, _lexicon(spark))
    added = spark.createDataFrame([("sunny", True, False), ("gloom", False, True)], "word string, is_pos boolean, is_neg boolean")
    update = lambda lexicon: mt.update_lexicon(spark, tweets, lexicon, added, f"{scratch}/l", f"{scratch}/s").collect()
    assert sorted(tuple(r) for r in update(_lexicon(spark))) == [
        (3, 2, 0, "Positive", "Positive"), (4, 0, 1, "Neutral", "Negative"), (5, 1, 1, "Neutral", "Neutral")
    ]
    saved = spark.createDataFrame(spark.read.parquet(f"{scratch}/l").collect())
    assert saved.count() == 4
    assert rows_of(tb.sentiment_scores(spark, f"{scratch}/s").read()) == rows_of(st.sentiment_table(tweets, saved))
    assert update(saved) == []


def test_emerging_words_count_authors_over_calendar_days(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice([0, 1, 2, 5, 8, 9, 12]), rng.randint(1, 6), rng.choice(["ab Cd", "cd", "ef gh", "Ab", "ij ij", None]), None) for i in range(150)]
    users = defaultdict(set)
    for _, day, user, text, _ in rows:
        for word in (text or "").lower().split():
            users[day, word].add(user)
    expected = []
    for day in {d for d, _ in users if d >= 7}:
        scored = []
        for (d, word), who in users.items():
            if d == day:
                before = sum(len(users.get((day - n, word), ())) for n in range(1, 8))
                scored.append((-7 * len(who) / (before + 7), -len(who), word, before))
        for rank, (growth, authors, word, before) in enumerate(sorted(scored)[:3], 1):
            expected.append((dt.date(2026, 3, 1) + dt.timedelta(days=day), rank, word, -authors, before, -growth))
    assert sorted(tuple(r) for r in ps.emerging_words(_tweets(spark, rows), k=3).collect()) == sorted(expected)


def test_article_phrases_score_neighbouring_words(spark):
    rng = random.Random(9)
    text = lambda: " ".join(rng.choice(["New York", "rain", "sun", "new", "old-town", "x1y"]) for _ in range(12))
    fields = [(f"u{i}", text(), text(), rng.choice([None, "", text()])) for i in range(30)]
    article = lambda u, a, b, c: {"source": None, "author": None, "title": a, "description": c, "url": u, "url_to_image": None, "published_at": None, "content": b}
    page = [article(*f) for f in fields]
    responses = spark.createDataFrame([(1, T0, "q", "ok", 30, page), (2, T0, "q", "ok", 30, page)], schemas.NEWS_RESPONSES)
    pairs, where = Counter(), defaultdict(set)
    for url, *texts in fields:
        for t in texts:
            words = "".join(c if "a" <= c <= "z" else " " for c in (t or "").lower()).split()
            for pair in zip(words, words[1:]):
                pairs[pair] += 1
                where[pair].add(url)
    n, expected = sum(pairs.values()), {}
    for (a, b), k in pairs.items():
        r, c = sum(v for p, v in pairs.items() if p[0] == a), sum(v for p, v in pairs.items() if p[1] == b)
        cells = [(k, r, c), (r - k, r, n - c), (c - k, n - r, c), (n - r - c + k, n - r, n - c)]
        score = 2 * sum(o * math.log(o * n / (x * y)) for o, x, y in cells if o)
        if k >= 5 and k > r * c / n and score >= 10.83:
            expected[f"{a} {b}"] = (k, len(where[a, b]), round(score, 6))
    found = {r.phrase: (r.occurrences, r.articles, round(r.score, 6)) for r in ar.article_phrases(responses).collect()}
    assert found == expected and "new york" in found


def test_backfill_empties_a_chosen_day_without_posts(spark, scratch):
    day = dt.date(2026, 3, 1)
    tb.sentiment_backfill(spark, _tweets(spark, [(1, 0, 1, "good", None), (2, 1, 1, "bad", None)]), _lexicon(spark), f"{scratch}/t")
    later = _tweets(spark, [(3, 2, 1, "good", None)])
    done = tb.sentiment_backfill(spark, later, _lexicon(spark), f"{scratch}/t")
    assert [r.created_date for r in done.collect()] == [day + dt.timedelta(days=2)]  # only what this run processed
    assert tb.sentiment_backfill(spark, later, _lexicon(spark), f"{scratch}/t", dates=[day]).collect() == []
    assert sorted(r.tweet_id for r in spark.read.parquet(f"{scratch}/t").collect()) == [2, 3]


def test_suggested_words_are_on_neither_list(spark):
    tweets = _tweets(spark, [(i, 0, 1, "good shiny" if i < 8 else "bad dull", None) for i in range(16)])
    labels = [(i, i, 1, "positive" if i < 8 else "negative", T0) for i in range(16)]
    found = mt.suggested_words(tweets, spark.createDataFrame(labels, schemas.TWEET_ANNOTATIONS), _lexicon(spark))
    assert sorted(tuple(r) for r in found.collect()) == [("dull", False, True), ("shiny", True, False)]
