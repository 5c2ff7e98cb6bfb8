"""Exact top-k search by inner product, over bit slices of the vectors.

Vector components become whole numbers.  A block of rows is then stored by bit
instead of by row: one bitmap per component and bit, holding that bit of every
row.  Only the leading bits of each component are sliced (``SLICES``).

1. A query's score is a weighted sum of components.  Each weight is a few
   signed powers of two, so the sum is one long addition of shifted bitmaps,
   done for all rows at once by carry-save adders of word-wide AND, OR and XOR.
2. The sums are bit slices too.  Reading them from the most significant slice
   downward, counting rows on the way, gives the k-th highest sum.
3. The bits that were left out can move a score by a known amount at most.  Rows
   that this could lift to the k-th place are the boundary rows: their inner
   products are computed exactly, and they alone are ranked.

Nothing is approximated: the result is that of comparing all rows.

Defined cases: rows with a null id, a null vector, or null or non-finite
components take no part; rows that share an id count once, with the smallest
vector; equal scores go to the smaller id; shorter vectors count as padded with
zeros; an empty table gives no rows; other columns are ignored; components so large that
sums leave the exact whole numbers fail the job, as overflow does in Spark.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexiscan.llm import vectors as vec

#: Leading bits of each component that are kept as bitmaps.
SLICES = 6


class BitSlices:
    """The bit-sliced index of one block of whole-number vectors (rows by components)."""

    def __init__(self, rows: np.ndarray, slices: int = SLICES):
        values = rows.astype(np.int64)
        self.count = len(values)
        self.low = values.min(0)
        width = [int(span).bit_length() for span in values.max(0) - self.low]
        self.shift = np.array([max(w - slices, 0) for w in width], np.int64)
        self.width = np.array(width, np.int64) - self.shift
        leading = (values - self.low) >> self.shift
        self.first = np.concatenate([[0], np.cumsum(self.width)])
        bits = np.zeros((self.first[-1] + 1, -(-self.count // 64) * 64), np.uint8)
        for d, place in enumerate(self.first[:-1]):
            for i in range(self.width[d]):
                bits[place + i, : self.count] = (leading[:, d] >> i) & 1
        bits[-1, : self.count] = 1
        maps = np.packbits(bits, axis=1, bitorder="little").view(np.uint64)
        self.maps, self.live = np.concatenate([maps[:-1], ~maps[:-1]]), maps[-1]

    def weighted_sum(self, weights: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Bit slices, least significant first, of the weighted sum of the leading bits of every row, plus
        a constant; and how much the bits left out can add to it between the lowest and the highest row."""
        heap: dict[int, list[int]] = {}
        for d in np.flatnonzero(weights):
            for power, negative in _signed_powers(int(weights[d])):
                # Minus a number is its complement plus a constant, which no comparison needs.
                place = int(self.first[d]) + negative * (len(self.maps) // 2)
                for i in range(int(self.width[d])):
                    heap.setdefault(power + int(self.shift[d]) + i, []).append(place + i)
        slack = int(np.abs(weights) @ ((1 << self.shift) - 1))
        if not heap:
            return [], slack
        out, carried, place = [], [], min(heap)
        out.extend([np.zeros_like(self.live)] * place)
        while place <= max(heap) or carried:
            if place in heap:
                carried.append(self.maps[heap[place]])
            level, carried = _add_up(np.concatenate(carried)) if carried else (np.zeros_like(self.live), [])
            out.append(level)
            place += 1
        return out, slack

    def boundary(self, total: list[np.ndarray], slack: int, k: int) -> np.ndarray:
        """Rows whose sum lies at most ``slack`` below the ``k``-th highest, so that they may be among the first ``k``."""
        equal, above, threshold = self.live.copy(), 0, 0
        if self.count > k:
            for place in range(len(total) - 1, -1, -1):
                ones = equal & total[place]
                n = int(np.bitwise_count(ones).sum())
                if above + n >= k:
                    equal, threshold = ones, threshold | 1 << place
                else:
                    equal, above = equal & ~total[place], above + n
        threshold = max(threshold - slack, 0)
        higher, equal = np.zeros_like(self.live), self.live.copy()
        for place in range(len(total) - 1, -1, -1):
            if threshold >> place & 1:
                equal &= total[place]
            else:
                higher |= equal & total[place]
                equal &= ~total[place]
        return np.flatnonzero(np.unpackbits((higher | equal).view(np.uint8), bitorder="little"))


def _signed_powers(weight: int) -> list[tuple[int, bool]]:
    """``weight`` as a shortest sum of powers of two with signs: ``(power, negative)``."""
    out, power, rest = [], 0, abs(weight)
    while rest:
        if rest & 1:
            down = rest & 3 == 3  # 0111 is cheaper as 1000 - 1
            out.append((power, down != (weight < 0)))
            rest += 1 if down else -1
        rest >>= 1
        power += 1
    return out


def _add_up(maps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add bitmaps of equal weight: the sum's bit of that weight, and bitmaps to carry to the next."""
    carried = []
    while len(maps) > 1:
        if len(maps) == 2:
            carried.append(maps[:1] & maps[1:])
            return maps[0] ^ maps[1], carried
        third = len(maps) // 3
        a, b, c = maps[:third], maps[third : 2 * third], maps[2 * third : 3 * third]
        half, both = a ^ b, a & b
        both |= half & c
        carried.append(both)
        maps = maps[2 * third :]  # ours alone: the sums take the place of the third part
        maps[:third] ^= half
    return maps[0], carried


def _search(k: int, steps: int):
    def with_queries(shared):
        def run(batches):
            queries = shared.value
            ids = queries["id"].to_numpy()
            weights = vec.whole_steps(vec.as_matrix(queries["vector"]), steps)
            top, who = np.full((len(ids), k), -np.inf), np.zeros((len(ids), k), np.int64)
            for block in vec.row_blocks(batches):
                rows, own = vec.whole_steps(vec.as_matrix(block["vector"]), steps), block["id"].to_numpy()
                width = min(rows.shape[1], weights.shape[1])
                rows = np.ascontiguousarray(rows[:, :width])
                vec.check_exact(weights, rows)
                index = BitSlices(rows)
                for q, query in enumerate(weights[:, :width].astype(np.int64)):
                    near = index.boundary(*index.weighted_sum(query), k + 1)  # one more: the query may be in the block
                    near = near[own[near] != ids[q]]
                    score = np.concatenate([top[q], rows[near] @ weights[q, :width]])[None]
                    top[q : q + 1], who[q : q + 1] = vec.best(score, np.concatenate([who[q], own[near]])[None], k)
            found = np.isfinite(top)
            yield pa.record_batch(
                {"query_id": np.repeat(ids, found.sum(1)), "id": who[found], "score": top[found].astype(np.int64)}
            )

        return run

    return with_queries


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, steps: int = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, id, score``: for each row with ``is_query`` true, the ``k`` other rows with the highest score.

    Components count as ``floor(steps * c)``; the score is the inner product of these whole
    numbers.  ``is_query`` is a condition on the column ``id``.  Each task sends ``k`` rows per query.
    """
    rows = vec.usable_vectors(vectors, id_column, vector_column)
    found = vec.passes(rows.where(is_query), rows, _search(k, steps), "query_id bigint, id bigint, score bigint")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")
