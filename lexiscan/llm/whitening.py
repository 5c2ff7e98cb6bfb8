"""Whitening of embeddings: decorrelated components of unit variance, from a merged eigendecomposition.

The covariance matrix is never solved from scratch over the table.  Its spectrum grows:

1. A task holds the eigenvectors and eigenvalues of the rows it has seen.  A block of rows is
   centred and condensed by a QR step into at most as many vectors as there are dimensions, with
   exactly the block's scatter.  Each of them is one rank-one update, and so is the
   distance between the block's mean and the task's.  An update solves the secular
   equation between neighbouring eigenvalues; entries that it would not move are
   deflated first.
2. The spectra of tasks merge in a tree by the same updates, one per eigenvector.
3. A Rayleigh-Ritz step over all rows refines the result to double precision: the table is
   projected on the merged eigenvectors, and the small, nearly diagonal covariance of the
   projections is solved.

Tasks send one spectrum or matrix of the vectors' width each, whatever their rows.

Defined cases: rows with a null id, a null vector, or null or non-finite entries take no
part; rows that share an id count once, with the smallest vector; shorter vectors count as
padded with zeros; components without variance cannot be whitened and are left out, so
equal rows alone, like an empty table, give no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscan.llm import vectors as vec
from lexiscan.sources.sinks import materialize

#: Partial results merged by one task; the last so many are merged by the driver.
FAN = 16
#: Halvings of the interval that holds a root of the secular equation.
HALVINGS = 90


@dataclass
class Spectrum:
    """Row count, exact sum, and eigenvalues (ascending) and eigenvectors of the scatter around the mean."""

    n: int
    total: np.ndarray
    values: np.ndarray
    basis: np.ndarray

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width, np.int64), np.zeros(width), np.eye(width))

    def add(self, n: int, total: np.ndarray, spread: np.ndarray) -> None:
        """Take in ``n`` rows with sum ``total`` whose scatter is that of the rows of ``spread``."""
        for row in spread:
            self._rank_one(row)
        if self.n and n:
            apart = total / n - self.total / self.n
            self._rank_one(apart * np.sqrt(self.n * n / (self.n + n)))
        self.n, self.total = self.n + n, self.total + total

    def _rank_one(self, v: np.ndarray) -> None:
        """Update to the scatter plus the outer product of ``v`` with itself."""
        z = self.basis.T @ v
        size = z @ z
        if size == 0:
            return
        tiny = 8 * np.finfo(float).eps * max(self.values[-1], size)
        self._gather_equal(z, tiny)
        moved = np.abs(z) * np.sqrt(size) > tiny
        if not moved.any():  # too short to change any eigenvalue
            return
        d, weight = self.values[moved], z[moved] ** 2
        origin, offset = _secular_roots(d, weight)
        # apart[i, j]: old eigenvalue j less new eigenvalue i, without cancellation.
        apart = (d - d[origin][:, None]) - offset[:, None]
        gaps = d[:, None] - d
        np.fill_diagonal(gaps, 1)
        # Weights for which the roots found are exact keep the new vectors orthogonal.
        exact = np.sqrt(np.abs(np.prod(apart / gaps, axis=0)))
        turn = (np.copysign(exact, z[moved]) / apart).T
        self.basis[:, moved] = self.basis[:, moved] @ (turn / np.linalg.norm(turn, axis=0))
        self.values[moved] = d[origin] + offset
        order = np.argsort(self.values, kind="stable")
        self.values, self.basis = self.values[order], self.basis[:, order]

    def _gather_equal(self, z: np.ndarray, tiny: float) -> None:
        """Within equal eigenvalues, turn the eigenvectors so that one of them holds all of ``z``."""
        edges = np.flatnonzero(np.diff(self.values) > tiny) + 1
        for first, last in zip([0, *edges], [*edges, len(z)]):
            part = z[first:last]
            norm = np.linalg.norm(part)
            if last - first > 1 and norm > 0:
                mirror = part.copy()
                mirror[-1] += np.copysign(norm, part[-1])
                block = self.basis[:, first:last]
                block -= np.outer(block @ mirror, mirror) * (2 / (mirror @ mirror))
                z[last - 1], z[first : last - 1] = -np.copysign(norm, part[-1]), 0


def _secular_roots(d: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots ``t`` of ``1 + sum(weight / (d - t)) = 0``, one above each ``d``, as the nearest ``d`` and an offset from it."""
    value = lambda gaps, t: 1 + np.sum(weight / (gaps - t[:, None]), axis=1)
    above = np.append(d[1:], d[-1] + weight.sum())
    half = (above - d) / 2
    near_lower = value(d - d[:, None], half) > 0
    near_lower[-1] = True
    origin = np.arange(len(d)) + ~near_lower
    gaps = d - d[origin][:, None]
    low, high = np.where(near_lower, 0, -half), np.where(near_lower, half, 0)
    high[-1] = 2 * half[-1]
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        left = value(gaps, middle) > 0
        low, high = np.where(left, low, middle), np.where(left, middle, high)
    return origin, (low + high) / 2


_PARTIAL = "n bigint, total array<bigint>, numbers array<double>"


def _partial(n: int, total: np.ndarray, numbers: np.ndarray) -> pa.RecordBatch:
    """What one task hands on, as one row of ``_PARTIAL``."""
    return pa.record_batch({"n": [n], "total": pa.array([total], pa.list_(pa.int64())), "numbers": [numbers]})


def _state(s: Spectrum) -> pa.RecordBatch:
    return _partial(s.n, s.total, np.concatenate([s.values, s.basis.ravel()]))


def _spectrum(row: dict) -> Spectrum:
    width, numbers = len(row["total"]), np.array(row["numbers"])
    return Spectrum(row["n"], np.array(row["total"]), numbers[:width].copy(), numbers[width:].reshape(width, width).copy())


def _join_spectra(states: list[dict]) -> pa.RecordBatch:
    merged = _spectrum(states[0])
    for other in map(_spectrum, states[1:]):
        merged.add(other.n, other.total, (other.basis * np.sqrt(np.maximum(other.values, 0))).T)
    return _state(merged)


def _join_sums(states: list[dict]) -> pa.RecordBatch:
    return _partial(sum(s["n"] for s in states), [], np.sum([s["numbers"] for s in states], axis=0))


def _over_all(rows: DataFrame, partial: Callable, join: Callable) -> dict:
    """Apply ``partial`` to every task's rows and ``join`` the results, ``FAN`` at a time."""
    states = materialize(rows.mapInArrow(partial, _PARTIAL), "partials")
    while states.count() > FAN:
        merge = lambda table: pa.Table.from_batches([join(table.select(["n", "total", "numbers"]).to_pylist())])
        groups = states.withColumn("group", F.monotonically_increasing_id())
        groups = groups.repartitionByRange(max(1, states.count() // FAN), "group").withColumn("group", F.spark_partition_id())
        states = materialize(groups.groupBy("group").applyInArrow(merge, _PARTIAL), "partials")
    found = states.toArrow().to_pylist()
    return join(found).to_pylist()[0] if found else {"n": 0}


def _steps(column: pa.ChunkedArray, steps: int, width: int) -> np.ndarray:
    """Whole-number components of each vector, padded to ``width``."""
    values = vec.whole_steps(vec.as_matrix(column), steps)
    return np.pad(values, ((0, 0), (0, width - values.shape[1])))


def _task_spectrum(steps: int, width: int):
    def run(batches):
        seen = Spectrum.empty(width)
        for block in vec.row_blocks(batches):
            x = _steps(block["vector"], steps, width)
            total = x.astype(np.int64).sum(0)
            seen.add(len(x), total, np.linalg.qr(x - total / len(x), mode="r"))
        if seen.n:
            yield _state(seen)

    return run


def _task_products(steps: int, mean: np.ndarray, onto: np.ndarray):
    """Sum over a task's rows of the outer products of their projections on the columns of ``onto``."""

    def run(batches):
        n, products = 0, np.zeros((onto.shape[1], onto.shape[1]))
        for block in vec.row_blocks(batches):
            placed = (_steps(block["vector"], steps, len(mean)) - mean) @ onto
            n, products = n + len(placed), products + placed.T @ placed
        if n:
            yield _partial(n, [], products.ravel())

    return run


def _square_sums(x: np.ndarray) -> pa.Array:
    """Exact sum of squares of each row of whole numbers."""
    if len(x) and int(np.abs(x).max(initial=0)) ** 2 * x.shape[1] >= 1 << 63:
        x = x.astype(object)  # Python's numbers have no upper limit
    return pa.array((x * x).sum(1).tolist(), pa.int64() if x.dtype != object else pa.decimal128(38, 0)).cast(pa.decimal128(38, 0))


def whiten(vectors: DataFrame, components: int = 32, steps: int = 64, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``id, component, n, deviation, whitened, explained, identity_error`` for each row and leading component.

    Entries count as ``floor(steps * c)``; a constant added to all of them changes nothing.
    Components are numbered from 1 by falling variance.  ``deviation`` is the exact squared distance from
    the mean, times ``n`` squared; ``explained`` the component's share of all variance;
    ``identity_error`` the largest entry by which the covariance of all whitened rows, measured over
    the table, misses the identity.
    """
    rows = vec.usable_vectors(vectors, id_column, vector_column)
    schema = "id bigint, component int, n bigint, deviation decimal(38, 0), whitened double, explained double, identity_error double"
    width = rows.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return rows.sparkSession.createDataFrame([], schema)
    merged = _spectrum(_over_all(rows, _task_spectrum(steps, width), _join_spectra))
    n, total, mean = merged.n, merged.total, merged.total / merged.n

    basis = np.linalg.qr(merged.basis[:, ::-1])[0]
    projected = np.array(_over_all(rows, _task_products(steps, mean, basis), _join_sums)["numbers"]).reshape(width, width) / n
    variance, turn = np.linalg.eigh((projected + projected.T) / 2)
    variance, onto = variance[::-1], (basis @ turn)[:, ::-1]
    kept = min(components, int(np.sum(variance > variance[0] * width * np.finfo(float).eps)))
    if not kept:
        return rows.sparkSession.createDataFrame([], schema)
    explained, onto = variance[:kept] / variance.sum(), onto[:, :kept] / np.sqrt(variance[:kept])
    covariance = np.array(_over_all(rows, _task_products(steps, mean, onto), _join_sums)["numbers"]).reshape(kept, kept) / n
    error = float(np.abs(covariance - np.eye(kept)).max())

    def run(batches):
        for block in vec.row_blocks(batches):
            x = _steps(block["vector"], steps, width)
            size = len(x) * kept
            each = np.repeat(np.arange(len(x)), kept)
            yield from pa.table(
                {
                    "id": block["id"].take(pa.array(each)),
                    "component": np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x)),
                    "n": np.full(size, n),
                    "deviation": _square_sums(x.astype(np.int64) * n - total).take(pa.array(each)),
                    "whitened": ((x - mean) @ onto).ravel(),
                    "explained": np.tile(explained, len(x)),
                    "identity_error": np.full(size, error),
                }
            ).to_batches(max_chunksize=1 << 16)

    return rows.mapInArrow(run, schema)
