"""Quality rules with an n-gram verdict.

Every document gets exact text counts (words, symbols, repeated lines and
repeated word windows).  Documents that fail the fixed count rules are
rejected; the others are judged by a logistic regression over hashed word and
character n-grams, trained on labelled documents, with calibrated
probabilities compared to a fixed threshold.

Training runs on a bounded sample of labelled rows (``sample_rows``, chosen by
a hash of the id); scoring runs over every whole text in Arrow batches, with
the weight vector (``2**hash_bits`` numbers, whatever the corpus) broadcast.

Defined cases: a null text counts as empty, has zero counts and fails the rules;
labels that are null or whose document is missing are ignored; without labels of
both kinds the verdict accepts every document that passes the rules; repeated
rows are judged one by one; columns other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscan.llm.textblocks import SPACE, Block, blocks, mix, ranges, repeated, runs_of, words

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
KEEP_FROM = 0.5
HASH_BITS = 16
SAMPLE_ROWS = 3000

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def text_counts(block: Block) -> dict[str, np.ndarray]:
    """Exact counts of each row: words, code points in words, symbols, repeated lines, repeated words."""
    data = block.data
    w = words(block)
    solid = ~SPACE[data]

    first, h = runs_of(w, WINDOW)
    twice, _ = repeated(w.row[first], h)
    cover = np.zeros(len(w.start) + 1, np.int64)
    np.add.at(cover, first[twice], 1)
    np.add.at(cover, first[twice] + WINDOW, -1)
    covered = np.cumsum(cover[:-1]) > 0

    cuts = np.unique(np.concatenate([block.offsets[:-1], np.flatnonzero(data == 10) + 1]))
    cuts = cuts[cuts < len(data)]
    ends = np.append(cuts[1:], len(data))
    stop = ends - (data[ends - 1] == 10) if len(cuts) else ends
    filled = np.concatenate([[0], np.cumsum(solid)])
    has_word = filled[stop] > filled[cuts] if len(cuts) else np.zeros(0, bool)
    line_start, line_stop = cuts[has_word], stop[has_word] if len(cuts) else cuts
    line_row = np.searchsorted(block.offsets, line_start, "right") - 1
    _, later = repeated(line_row, ranges(block, line_start, line_stop))

    return {
        "n_words": np.diff(w.bounds),
        "word_chars": block.per_row(solid & ((data & 0xC0) != 0x80)),
        "n_symbols": block.per_row(_SYMBOL[data]),
        "n_dup_lines": np.bincount(line_row[later], minlength=block.rows),
        "n_repeat_words": np.bincount(w.row[covered], minlength=block.rows),
    }


def ngrams(block: Block, bits: int = HASH_BITS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(row, slot)`` of each word, word pair and 4-byte string; a quarter of the slots for each word kind."""
    w = words(block)
    half = np.uint64(1 << (bits - 1))
    quarter = np.uint64(1 << (bits - 2))
    yield w.row, (w.hash % quarter).astype(np.int64)
    first, h = runs_of(w, 2)
    yield w.row[first], (h % quarter + quarter).astype(np.int64)
    d = block.data.astype(np.uint64)
    if len(d) >= 4:
        grams = d[:-3] | d[1:-2] << np.uint64(8) | d[2:-1] << np.uint64(16) | d[3:] << np.uint64(24)
        row = np.repeat(np.arange(block.rows), np.diff(block.offsets))
        inside = row[:-3] == row[3:]
        yield row[:-3][inside], (mix(grams[inside]) % half + half).astype(np.int64)


@dataclass(frozen=True)
class NgramModel:
    """Weights over hashed n-grams, and the slope and offset that calibrate their sum."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, block: Block) -> np.ndarray:
        """Calibrated probability that each row is of good quality."""
        total = np.zeros(block.rows)
        for row, slot in ngrams(block, int(len(self.weights)).bit_length() - 1):
            n = np.bincount(row, minlength=block.rows)
            total += np.bincount(row, self.weights[slot], block.rows) / np.maximum(n, 1)
        return 1 / (1 + np.exp(-np.clip(self.slope * total + self.offset, -30, 30)))


def _sample_features(bits: int):
    def run(batches):
        for batch in batches:
            for block in blocks(batch["text"]):
                size = 1 << bits
                keys, values = [], []
                for row, slot in ngrams(block, bits):
                    n = np.bincount(row, minlength=block.rows)
                    key, count = np.unique(row * size + slot, return_counts=True)
                    keys.append(key)
                    values.append(count / n[key // size])
                key, value = np.concatenate(keys), np.concatenate(values)
                order = np.argsort(key, kind="stable")
                key, value = key[order], value[order].astype(np.float32)
                cut = np.searchsorted(key, np.arange(block.rows + 1) * size).astype(np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(block.first, block.rows),
                        "label": batch["label"].slice(block.first, block.rows),
                        "slots": pa.ListArray.from_arrays(cut, (key % size).astype(np.int32)),
                        "shares": pa.ListArray.from_arrays(cut, value),
                    }
                )

    return run


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _fit(slot, value, bounds, y, size, passes=60, ridge=1e-5):
    """Class-balanced ridge logistic regression by gradient steps scaled per slot.

    ``slot`` and ``value`` list the features row after row, ``bounds`` where each row starts.
    """
    n_good = max(y.sum(), 1)
    weight = np.where(y == 1, 0.5 / n_good, 0.5 / max(len(y) - n_good, 1))
    by_slot = np.argsort(slot, kind="stable")
    slot_row = np.repeat(np.arange(len(y)), np.diff(bounds))[by_slot]
    slot_value = value[by_slot]
    slot_bounds = np.searchsorted(slot[by_slot], np.arange(size + 1))
    w, b = np.zeros(size), 0.0
    first, second = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, passes + 1):
        z = _sums(w[slot] * value, bounds) + b
        error = weight * (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y)
        grad = np.append(_sums(error[slot_row] * slot_value, slot_bounds) + ridge * w, error.sum())
        first = 0.9 * first + 0.1 * grad
        second = 0.99 * second + 0.01 * grad**2
        move = 0.5 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return w


def _calibrate(z: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through held-back scores (Newton steps with a small ridge)."""
    p = np.array([1.0 / max(z.std(), 1e-6), 0.0])
    x = np.stack([z, np.ones_like(z)], 1)
    target = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    for _ in range(50):
        q = 1 / (1 + np.exp(-np.clip(x @ p, -30, 30)))
        hessian = x.T @ (x * (q * (1 - q) + 1e-9)[:, None]) + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (q - target))
        p = p - np.clip(step, -5, 5)
    return float(p[0]), float(p[1])


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, bits: int = HASH_BITS) -> NgramModel | None:
    """Fit the n-gram model on at most ``sample_rows`` labelled documents (``doc_id, label``).

    Three quarters of the sample fit the weights, the rest calibrates them.
    Returns None when the sample does not hold both labels on either side.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
    rows = texts.mapInArrow(
        _sample_features(bits), "doc_id bigint, label int, slots array<int>, shares array<float>"
    ).toArrow()
    if rows.num_rows == 0:
        return None
    rows = rows.sort_by("doc_id").combine_chunks()
    y = rows["label"].to_numpy().astype(float)
    bounds = np.append(0, np.cumsum([len(s) for s in rows["slots"].chunk(0)]))
    slot, value = rows["slots"].chunk(0).flatten().to_numpy(), rows["shares"].chunk(0).flatten().to_numpy()
    held = np.arange(len(y)) % 4 == 3
    if min(y[held].sum(), (1 - y[held]).sum(), y[~held].sum(), (1 - y[~held]).sum()) == 0:
        return None
    row = np.repeat(np.arange(len(y)), np.diff(bounds))
    use = ~held[row]
    new_bounds = np.append(0, np.cumsum(np.diff(bounds)[~held]))
    weights = _fit(slot[use], value[use], new_bounds, y[~held], 1 << bits)
    z = np.bincount(row, weights[slot] * value, len(y))
    return NgramModel(weights.astype(np.float32), *_calibrate(z[held], y[held]))


def apply_rules(documents: DataFrame, model: NgramModel | None, keep_from: float = KEEP_FROM) -> DataFrame:
    """Counts, rule outcome, n-gram probability and verdict of every document.

    Returns ``doc_id``, the counts, ``base_failed``, ``kept`` and ``score`` (null without a model).
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def judge(batches):
        for batch in batches:
            for block in blocks(batch["text"]):
                c = text_counts(block)
                failed = (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEAT_PERCENT * c["n_words"])
                score = shared.value.score(block) if shared.value else None
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"].slice(block.first, block.rows)}
                    | {name: pa.array(c[name], pa.int64()) for name in COUNTS}
                    | {
                        "base_failed": pa.array(failed),
                        "kept": pa.array(~failed & (score >= keep_from) if score is not None else ~failed),
                        "score": pa.array(score if score is not None else [None] * block.rows, pa.float64()),
                    }
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, {', '.join(f'{c} bigint' for c in COUNTS)}, base_failed boolean, kept boolean, score double"
    return documents.select("doc_id", "text").mapInArrow(judge, schema)
