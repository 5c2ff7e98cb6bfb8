"""Cut a document table into shards of nearly equal size that never split equal texts.

Texts are hashed into a fixed number of atomic groups, in the order of their
hash.  The shards are runs of consecutive groups: a binary search finds the
smallest capacity at which a greedy filling needs no more than the wanted
number of shards, and the cuts are then set as evenly as that capacity allows.

The search works on one total per group (``GROUPS`` numbers whatever the
corpus); reading, grouping and numbering of the rows are DataFrame steps.

Defined cases: a null text has zero bytes and is grouped with other nulls; repeated
rows stay together and get a slot each; an empty table gives no rows; a group of
copies larger than a fair share makes its shard as large as itself; fewer groups
than shards leave shards empty; other columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscan.operators.ordering import running_offset
from lexiscan.sources.sinks import materialize

GROUPS = 1 << 16
ROW_BYTES = 16


def _greedy(ends: list[int], capacity: int, shards: int) -> bool:
    """Whether runs of at most ``capacity`` cover all groups; ``ends`` are their running totals."""
    filled = 0
    for _ in range(shards):
        at = bisect_right(ends, filled + capacity)
        if at == len(ends):
            return True
        filled = ends[at - 1] if at else 0
    return False


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """First group of each shard after the first, for the smallest possible largest shard.

    ``sizes`` are the ordered group sizes.  Among the cuts that keep this
    capacity, each is set as near as possible to an equal share of what is left.
    """
    ends = list(accumulate(sizes))
    if not ends:
        return [0] * (shards - 1)
    low, high = max(max(sizes), -(-ends[-1] // shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if _greedy(ends, middle, shards) else (middle + 1, high)
    starts = [0, *ends]
    # earliest[k]: where the last k shards can begin at this capacity
    earliest = [len(sizes)]
    for _ in range(shards - 1):
        earliest.append(bisect_left(starts, starts[earliest[-1]] - low))
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        share = starts[at] + (ends[-1] - starts[at]) / (left + 1)
        near = bisect_left(starts, share)
        if near and share - starts[near - 1] < starts[min(near, len(sizes))] - share:
            near -= 1
        last = bisect_right(starts, starts[at] + low) - 1
        at = min(max(near, earliest[left], at), last)
        cuts.append(at)
    return cuts


def assign_shards(documents: DataFrame, shards: int) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for each row of ``documents`` (``doc_id, text``).

    ``size`` is the text's UTF-8 bytes plus 16; ``slot`` numbers the rows of a
    shard from 0 by text group and ``doc_id``.
    """
    text = F.col("text")
    rows = materialize(
        documents.select(
            "doc_id",
            (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("bigint").alias("size"),
            F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("text_group"),
        ),
        "sizes",
    )
    totals = dict(rows.groupBy("text_group").agg(F.sum("size")).toPandas().itertuples(index=False))
    cuts = minimax_cuts([int(totals.get(g, 0)) for g in range(GROUPS)], shards)
    starts = F.array(*(F.lit(c) for c in cuts)) if cuts else F.array().cast("array<int>")
    placed = rows.withColumn("shard", F.size(F.filter(starts, lambda c: c <= F.col("text_group"))))
    slots = running_offset(placed, ["text_group", "doc_id"], partition_by=["shard"], out="slot")
    return slots.select("doc_id", "size", "text_crc32", "shard", "slot")
