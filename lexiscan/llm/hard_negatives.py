"""Hard-negative mining: rows of another label that score just below an anchor's positives.

An anchor's positives are its best-scoring rows of the same label.  Each positive asks for
the best negatives in its own score window, ``share`` of its score up to the score
itself, and the windows overlap.  One search answers them all:

1. The positives' scores are the upper limits of the windows.  They cut the scores
   below the highest limit into disjoint slots, so a negative belongs to one slot.
2. A task keeps the best ``k`` negatives per anchor and slot, and merges what its blocks
   find, so a task sends a few rows per anchor however many rows match.
3. The slots of an anchor are merged from the lowest to the highest, keeping ``k`` each
   time.  What is held after a slot is the answer below its upper limit.  The
   window's lower limit only cuts off the tail of that answer.

Defined cases: rows with a null id, label or vector, or null or non-finite components
take no part; rows that share an id count once, with the smallest vector; equal scores
go to the smaller id; an anchor without other rows of its label, and a window without
rows, give nothing; an empty table gives no rows; other columns are ignored; components
so large that sums leave the exact whole numbers fail the job, as overflow does in Spark.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexiscan.llm import vectors as vec
from lexiscan.sources.sinks import materialize

#: Anchors whose scores against a block are held at once.
TILE = 64


def _tile_best(scores: np.ndarray, wanted: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``k`` wanted columns of each row; ``ids`` ascend, so an earlier column wins a tie."""
    n = len(ids)
    # Score and place as one number: no two are equal, so a partial sort finds the exact winners.
    key = np.where(wanted, scores * n + np.arange(n - 1, -1, -1.0), -np.inf)
    if n > k:
        at = np.argpartition(key, n - k, axis=1)[:, n - k :]
    else:
        at = np.broadcast_to(np.arange(n), key.shape)
    return np.where(np.isfinite(np.take_along_axis(key, at, 1)), np.take_along_axis(scores, at, 1), -np.inf), ids[at]


def _search(k: int, steps: int, negatives: bool):
    """Best ``k`` rows per anchor: of its own label, or of other labels in each slot below ``limits``."""

    def with_anchors(shared):
        def run(batches):
            anchors = shared.value
            ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
            queries = vec.whole_steps(vec.as_matrix(anchors["vector"]), steps)
            if negatives:  # slot j: scores up to limit j and above limit j + 1
                upper = vec.as_matrix(anchors["limits"])
                upper[np.arange(upper.shape[1]) >= anchors["limits"].combine_chunks().value_lengths().to_numpy()[:, None]] = -np.inf
            else:
                upper = np.full((len(ids), 1), np.inf)
            lower = np.concatenate([upper[:, 1:], np.full((len(ids), 1), -np.inf)], axis=1)
            slots = upper.shape[1]
            top, who = np.full((slots, len(ids), k), -np.inf), np.zeros((slots, len(ids), k), np.int64)
            for block in vec.row_blocks(batches):
                rows, own, label = vec.whole_steps(vec.as_matrix(block["vector"]), steps), block["id"].to_numpy(), block["label"].to_numpy()
                width = min(rows.shape[1], queries.shape[1])
                vec.check_exact(queries, rows, vec.EXACT // (len(own) + 1))
                for a in range(0, len(ids), TILE):
                    tile = slice(a, a + TILE)
                    scores = queries[tile, :width] @ rows[:, :width].T
                    same = labels[tile, None] == label
                    wanted = ~same if negatives else same & (ids[tile, None] != own)
                    for j in range(slots):
                        inside = wanted & (scores <= upper[tile, j, None]) & (scores > lower[tile, j, None])
                        new, found = _tile_best(scores, inside, own, k)
                        top[j, tile], who[j, tile] = vec.best(
                            np.concatenate([top[j, tile], new], axis=1), np.concatenate([who[j, tile], found], axis=1), k
                        )
            slot, anchor, place = np.nonzero(np.isfinite(top))
            yield pa.record_batch(
                {"anchor_id": ids[anchor], "slot": slot, "id": who[slot, anchor, place], "score": top[slot, anchor, place].astype(np.int64)}
            )

        return run

    return with_anchors


_FOUND = "anchor_id bigint, slot bigint, id bigint, score bigint"


def _first(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` rows of each anchor and slot, with their ``rank``."""
    by_score = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    k: int = 5,
    positives: int = 5,
    percent: int = 80,
    steps: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components count as ``floor(steps * c)`` and a score is the inner product of these whole
    numbers.  Anchors are the rows for which ``is_anchor``, a condition on ``id``, is true.  Each of an
    anchor's first ``positives`` rows of its label gets the first ``k`` rows of other labels
    with ``percent`` percent of the positive's score at least, and its score at most.
    """
    labelled = vectors.where(F.col(label_column).isNotNull())
    named = labelled.select(id_column, vector_column, F.col(label_column).cast("bigint").alias("label"))
    rows = vec.usable_vectors(named, id_column, vector_column, "label")
    anchors = rows.where(is_anchor)
    near = materialize(_first(vec.passes(anchors, rows, _search(positives, steps, False), _FOUND), positives), "positives")

    limits = near.groupBy("anchor_id").agg(F.reverse(F.array_sort(F.collect_set("score"))).alias("limits"))
    asking = materialize(anchors.join(limits, anchors["id"] == limits["anchor_id"]).drop("anchor_id"), "anchors")
    found = _first(vec.passes(asking, rows, _search(k, steps, True), _FOUND), k)

    entry = F.struct((-F.col("score")).alias("below"), "id")
    by_slot = found.groupBy("anchor_id").agg(F.collect_list(F.struct("slot", entry.alias("entry"))).alias("found"))
    # From the lowest slot up: the best k so far are the answer below that slot's upper limit.
    merged = F.expr(f"""aggregate(
        sequence(size(limits) - 1, 0, -1),
        cast(array() as array<array<struct<below: bigint, id: bigint>>>),
        (held, j) -> concat(array(slice(array_sort(concat(
            transform(filter(found, x -> x.slot = j), x -> x.entry),
            coalesce(get(held, 0), array()))), 1, {k})), held))""")
    answers = limits.join(by_slot, "anchor_id").select("anchor_id", F.posexplode(F.arrays_zip("limits", merged.alias("best"))).alias("slot", "a"))
    answers = answers.select("anchor_id", F.col("a.limits").alias("score"), F.col("a.best").alias("best"))
    windows = near.select("anchor_id", F.col("id").alias("positive_id"), "score").join(answers, ["anchor_id", "score"])
    return (
        windows.select("anchor_id", "positive_id", F.posexplode("best").alias("place", "n"), F.col("score").alias("positive_score"))
        .withColumn("negative_score", -F.col("n.below"))
        .where(percent * F.col("positive_score") <= 100 * F.col("negative_score"))
        .select("anchor_id", "positive_id", (F.col("place") + 1).cast("int").alias("rank"), F.col("n.id").alias("negative_id"), "positive_score", "negative_score")
    )
