"""Related articles against a comparison of all pairs."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from conftest import rows_of

from lexiscan.operators import articles as ar
from lexiscan.operators import related
from lexiscan.sources import readers as rd


def _all_cosines(bodies: dict[str, str | None]) -> dict[tuple[str, str], float]:
    counts = {url: Counter(w for w in (body or "").split(" ") if w) for url, body in bodies.items()}
    df = Counter(word for words in counts.values() for word in words)
    idf = {word: math.floor(math.log10(len(bodies) // n) * 100) / 100 for word, n in df.items()}
    weights = {url: {w: n * idf[w] for w, n in words.items() if idf[w]} for url, words in counts.items()}
    norm = {url: math.sqrt(sum(x * x for x in w.values())) for url, w in weights.items()}
    found = {}
    for a, wa in weights.items():
        for b, wb in weights.items():
            dot = sum(x * wb[word] for word, x in wa.items() if word in wb) if a != b else 0
            if dot:
                found[a, b] = dot / norm[a] / norm[b]
    return found


def _check(found: list, bodies: dict[str, str | None], share: float, k: int = 5) -> None:
    cosine = _all_cosines(bodies)
    best: dict[str, list[float]] = {}
    for (a, _), value in cosine.items():
        best.setdefault(a, []).append(value)
    ideal = sum(sum(sorted(values)[-k:]) for values in best.values())
    by_url: dict[str, list] = {}
    for r in sorted(found, key=lambda r: (r.url, r.rank)):
        assert r.similarity == pytest.approx(cosine[r.url, r.related_url], abs=1e-12)
        by_url.setdefault(r.url, []).append(r)
    for rows in by_url.values():
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= k
        assert len({r.related_url for r in rows}) == len(rows)
        assert all(a.similarity >= b.similarity for a, b in zip(rows, rows[1:]))
    assert sum(r.similarity for r in found) >= share * ideal


def test_small_corpus_is_compared_whole(spark):
    """Made-up bodies, among them copies, a blank, a missing one, words of all articles and one long text."""
    rng = random.Random(2)
    words = ["".join(rng.choice("abcdefg") for _ in range(4)) for _ in range(150)]
    bodies: dict[str, str | None] = {f"u{i}": "the " + " ".join(rng.choices(words, k=20)) for i in range(40)}
    bodies |= {"copy1": bodies["u1"], "copy2": bodies["u1"], "blank": " ", "none": None, "common": "the the", "alone": "unseen"}
    bodies["long"] = " ".join(f"w{i}" for i in range(20_000)) + " " + words[0]
    df = spark.createDataFrame(list(bodies.items()), "url string, body string").repartition(3)
    found = related.nearest_articles(df).collect()
    _check(found, bodies, share=1 - 1e-9)
    assert not {"blank", "none", "alone"} & {r.url for r in found}
    assert related.nearest_articles(df.limit(0)).count() == 0


def test_small_blocks_still_find_most_neighbours(spark, data_dir):
    """With 32 articles a block, most pairs of the news corpus never meet."""
    responses = rd.news_responses(spark, f"{data_dir}/sf0.01")
    bodies = ar.distinct_bodies(responses).select("url", "body")
    found = related.nearest_articles(bodies, block=32).collect()
    _check(found, {r.url: r.body for r in bodies.collect()}, share=0.8)


def test_repeated_responses_change_nothing(spark, data_dir):
    responses = rd.news_responses(spark, f"{data_dir}/sf0.001")
    once, twice = (related.related_articles(r).select("url", "rank", "similarity") for r in (responses, responses.union(responses)))
    assert rows_of(once) == rows_of(twice)
