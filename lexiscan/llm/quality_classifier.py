"""Document quality by regularised quadratic discriminant analysis.

Each text is reduced to a short vector of transformed statistics: lengths on a
log scale, shares of character kinds, words and repetitions on an arcsine
scale.  For each label the labelled vectors give a mean and a covariance that is
shrunk towards the covariance pooled over both labels and towards its diagonal.
A text's score is the probability that follows from the difference of the two
Gaussian log densities and the label frequencies; the Cholesky factors behind
the Mahalanobis distances are computed once and broadcast.

One pass over the texts feeds both fitting and scoring.  The moments are summed
over all labelled rows by Spark, so only a few hundred numbers reach the driver.

Defined cases: null and empty texts have the statistics of an empty text and are
scored like any other; labels that are null or without a document are ignored; if
one label is missing, every score is 1.0 or 0.0 for the only label known, and 0.5
without any label; repeated rows are scored one by one; columns other than
``doc_id`` and ``text`` are never read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscan.llm.quality_rules import text_counts
from lexiscan.llm.textblocks import SPACE, Block, blocks, repeated, words
from lexiscan.sources.sinks import materialize

TO_POOLED = 0.1
TO_DIAGONAL = 0.05


def _kind(test) -> np.ndarray:
    return np.array([test(i) for i in range(256)])


_KINDS = [
    _kind(lambda b: chr(b).isdigit() and b < 128),
    _kind(lambda b: 65 <= b <= 90),
    _kind(lambda b: chr(b) in ".,;:!?'\"-()"),
    _kind(lambda b: b < 128 and not chr(b).isalnum() and not SPACE[b] and chr(b) not in ".,;:!?'\"-()"),
    _kind(lambda b: b >= 128),
    _kind(lambda b: bool(SPACE[b])),
    _kind(lambda b: b == 10),
    _kind(lambda b: chr(b) in "aeiouAEIOU"),
]


def statistics(block: Block) -> np.ndarray:
    """Transformed statistics of each row, one row of numbers per text."""
    counts = text_counts(block)
    w = words(block)
    n_bytes = np.diff(block.offsets)
    n_words = counts["n_words"]
    length = w.stop - w.start
    _, seen = repeated(w.row, w.hash)
    share = lambda part, whole: np.arcsin(np.sqrt(np.clip(part / np.maximum(whole, 1), 0, 1)))
    by_word = lambda chosen: np.bincount(w.row[chosen], minlength=block.rows)
    lines = block.per_row(_KINDS[6][block.data]) + 1
    return np.stack(
        [np.log1p(n_bytes), np.log1p(n_words), np.log1p(counts["word_chars"] / np.maximum(n_words, 1)), np.log1p(n_words / lines)]
        + [share(block.per_row(kind[block.data]), n_bytes) for kind in _KINDS]
        + [share(counts[name], n_words) for name in ("n_symbols", "n_repeat_words")]
        + [share(counts["n_dup_lines"], lines), share(by_word(seen), n_words)]
        + [share(by_word(length <= 3), n_words), share(by_word(length > 12), n_words)],
        axis=1,
    )


@dataclass(frozen=True)
class Discriminant:
    """Per label: log frequency minus half the log determinant, mean, and inverse Cholesky factor."""

    constant: tuple[float, float]
    mean: np.ndarray
    factor: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        z = [c - 0.5 * (((x - m) @ f.T) ** 2).sum(1) for c, m, f in zip(self.constant, self.mean, self.factor)]
        return 1 / (1 + np.exp(np.clip(z[0] - z[1], -700, 700)))


def _vectors(batches):
    for batch in batches:
        for block in blocks(batch["text"]):
            x = statistics(block)
            cuts = np.arange(block.rows + 1, dtype=np.int32) * x.shape[1]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].slice(block.first, block.rows), "x": pa.ListArray.from_arrays(cuts, x.ravel())}
            )


def _moments(labelled: DataFrame) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """Count, sum and sum of products of the vectors of each label."""
    one = F.concat(F.array(F.lit(1.0)), "x")
    products = F.flatten(F.transform(one, lambda a: F.transform(one, lambda b: a * b)))
    sums = labelled.select("label", F.posexplode(products).alias("cell", "value")).groupBy("label", "cell").agg(F.sum("value").alias("value"))
    found = {}
    for label, cells in sums.toPandas().groupby("label"):
        m = cells.sort_values("cell")["value"].to_numpy()
        m = m.reshape(int(np.sqrt(len(m))), -1)
        found[int(label)] = (m[0, 0], m[0, 1:], m[1:, 1:])
    return found


def fit(vectors: DataFrame, labels: DataFrame) -> Discriminant | None:
    """Fit to ``vectors`` (``doc_id, x``) labelled by ``labels`` (``doc_id, label`` 0 or 1); None if a label is missing."""
    chosen = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    moments = _moments(vectors.join(chosen, "doc_id"))
    if len(moments) < 2:
        return None
    total = sum(m[0] for m in moments.values())
    means = [moments[k][1] / moments[k][0] for k in (0, 1)]
    scatter = [moments[k][2] - moments[k][0] * np.outer(m, m) for k, m in zip((0, 1), means)]
    pooled = sum(scatter) / total + 1e-6 * np.eye(len(means[0]))
    constants, factors = [], []
    for k in (0, 1):
        own = (scatter[k] + TO_POOLED * total * pooled) / (moments[k][0] + TO_POOLED * total)
        own = (1 - TO_DIAGONAL) * own + TO_DIAGONAL * np.diag(np.diag(pooled))
        lower = np.linalg.cholesky(own)
        constants.append(float(np.log(moments[k][0] / total) - np.log(np.diag(lower)).sum()))
        factors.append(np.linalg.inv(lower))
    return Discriminant(tuple(constants), np.array(means), np.array(factors))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score`` for each row of ``documents`` (``doc_id, text``): the probability of label 1."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    vectors = materialize(documents.select("doc_id", "text").mapInArrow(_vectors, f"doc_id {kind}, x array<double>"), "statistics")
    model = fit(vectors, labels)
    if model is None:
        only = labels.where("label in (0, 1)").agg(F.avg("label")).first()[0]
        return vectors.select("doc_id", F.lit(0.5 if only is None else float(only)).alias("score"))
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": shared.value.score(x)})

    return vectors.mapInArrow(score, f"doc_id {kind}, score double")
