"""The vector operators against plain numpy versions, on made-up vectors with odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexiscan.llm import hard_negatives, topk_search, vectors, whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, score double"


def _rows() -> list[tuple]:
    """Made-up vectors: random ones, a block of equal ones, ties, repeated rows, and unusable ones."""
    rng = np.random.default_rng(5)
    points = rng.normal(size=(300, 6)) * 0.3 + rng.integers(0, 2, (300, 1)) * 0.4
    points[100:200] = points[100]
    rows = [(i, p.tolist(), int(rng.integers(0, 3)), "kept", 1.0) for i, p in enumerate(points)]
    odd = [None, [0.1, None, 0.2, 0.1, 0.3, 0.4], [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    rows += [(300 + i, v, 1, None, None) for i, v in enumerate(odd)]
    return [*rows, rows[0], rows[150], (400, points[3].tolist(), None, None, None), (None, points[4].tolist(), 1, None, None)]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(5)


def _usable(steps: int) -> tuple[np.ndarray, np.ndarray, list]:
    rows = {r[0]: r for r in _rows() if r[0] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all()}
    ids = sorted(rows)
    return np.array(ids), np.floor(steps * np.array([np.float32(rows[i][1]) for i in ids], float)).astype(int), [rows[i][2] for i in ids]


def _ranked(ids, scores) -> list[int]:
    return sorted(range(len(ids)), key=lambda i: (-scores[i], ids[i]))


def test_top_k_equals_comparing_all_rows(table, monkeypatch):
    monkeypatch.setattr(vectors, "SLICE_VALUES", 100)  # several passes
    found = topk_search.top_k(table, F.col("id") % 20 == 0)
    ids, x, _ = _usable(256)
    expected = set()
    for a in np.flatnonzero(ids % 20 == 0):
        score = x @ x[a]
        best = [i for i in _ranked(ids, score) if i != a][:5]
        expected |= {(ids[a], rank, ids[i], score[i]) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected
    assert found.count() == len(expected)


def test_bit_slices_add_up_for_any_number_of_slices():
    rng = np.random.default_rng(1)
    rows = rng.integers(-300, 300, (130, 5))
    rows[:, 3] = 7
    for slices in (1, 4, 16):
        index = topk_search.BitSlices(rows, slices)
        for weights in rng.integers(-40, 40, (10, 5)):
            near = index.boundary(*index.weighted_sum(weights), 9)
            best = np.argsort(-(rows @ weights), kind="stable")[:9]
            assert set(best) <= set(near)
            if slices == 16:  # nothing left out: only ties come on top
                assert (rows[near] @ weights).min() == (rows[best] @ weights).min()


def test_hard_negatives_equal_comparing_all_rows(table, monkeypatch):
    monkeypatch.setattr(vectors, "SLICE_VALUES", 100)
    found = hard_negatives.hard_negatives(table, F.col("id") % 10 == 0)
    ids, x, labels = _usable(256)
    labelled = [i for i, label in enumerate(labels) if label is not None]
    ids, x, labels = ids[labelled], x[labelled], np.array([labels[i] for i in labelled])
    expected = set()
    for a in np.flatnonzero(ids % 10 == 0):
        score = x @ x[a]
        order = _ranked(ids, score)
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            inside = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            expected |= {(ids[a], ids[p], rank, ids[i], score[p], score[i]) for rank, i in enumerate(inside[:5], 1)}
    assert len(expected) > 50
    assert {tuple(r) for r in found.collect()} == expected
    assert found.count() == len(expected)


def test_whitened_components_equal_a_direct_solution(table, monkeypatch):
    monkeypatch.setattr(whitening, "FAN", 2)  # several rounds of merging
    rows = whitening.whiten(table, components=4).orderBy("id", "component").collect()
    ids, x, _ = _usable(64)
    n, centred = len(x), x - x.mean(0)
    values, onto = np.linalg.eigh(centred.T @ centred / n)
    values, onto = values[::-1], onto[:, ::-1]
    assert [r.id for r in rows] == [i for i in ids for _ in range(4)]
    assert [int(r.deviation) for r in rows[::4]] == ((n * x - x.sum(0)) ** 2).sum(1).tolist()
    expected = (centred @ onto / np.sqrt(values))[:, :4]
    assert np.allclose(np.abs([r.whitened for r in rows]), np.abs(expected).ravel(), atol=1e-9)
    assert np.allclose([r.explained for r in rows[:4]], values[:4] / values.sum())
    assert rows[0].n == n and rows[0].identity_error < 1e-9


def test_spectrum_follows_every_row():
    rng = np.random.default_rng(2)
    rows = np.floor(rng.normal(size=(60, 7)) * 20)
    rows[:, 5], rows[10:20] = rows[:, 4], rows[10]  # equal columns and equal rows deflate
    seen = whitening.Spectrum.empty(7)
    for row in rows:
        seen.add(1, row.astype(int), row[None] * 0)
    scatter = (rows - rows.mean(0)).T @ (rows - rows.mean(0))
    assert np.allclose(seen.basis * seen.values @ seen.basis.T, scatter, atol=1e-8)
    assert np.allclose(seen.basis.T @ seen.basis, np.eye(7), atol=1e-10)


def test_fewer_rows_than_dimensions(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(9, 20))
    few = spark.createDataFrame([(i, p.tolist(), 1, None, None) for i, p in enumerate([*points, *points])], SCHEMA)
    rows = whitening.whiten(few).collect()
    assert len(rows) == 18 * 8 and rows[0].identity_error < 1e-9  # nine different points span eight dimensions


def test_deviations_stay_exact_beyond_64_bits():
    assert [int(v) for v in whitening._square_sums(np.array([[1 << 40, 3], [0, 1]])).to_pylist()] == [(1 << 80) + 9, 1]


@pytest.mark.parametrize("rows", [[], [(1, None, 1, None, None)], [(1, [0.5, 0.5], 1, None, None)]])
def test_tables_without_a_pair(spark, rows):
    few = spark.createDataFrame(rows, SCHEMA)
    assert topk_search.top_k(few, F.col("id") > 0).collect() == []
    assert hard_negatives.hard_negatives(few, F.col("id") > 0).collect() == []
    assert whitening.whiten(few).collect() == []


def test_fewer_rows_than_asked_for_and_shorter_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 0.0], 1, None, None), (2, [1.0], 1, None, None), (3, [], 2, None, None)], SCHEMA)
    found = topk_search.top_k(few, F.col("id") == 1).collect()
    assert [tuple(r) for r in found] == [(1, 1, 2, 65536), (1, 2, 3, 0)]
