"""Near-duplicate documents: an exact Jaccard join on word shingles.

Documents link when the shares of their distinct five-word shingles overlap to
at least ``threshold``.  The join compares *sets*, so equal texts are one
vertex and copies never meet as pairs:

1. One pass over the texts gives every document the fingerprint and size of its
   set, and counts the shingles: tasks hand on their hashes sorted and cut into
   ranges, and each range is counted by itself.  The most frequent shingles are
   listed with their counts; how many ranges there are follows the amount of text.
2. Each set is ordered rarest shingle first: those not listed, then the listed ones
   by count.  Two similar sets must share a shingle in their leading quarter, so
   only that prefix is shuffled.
3. Sets meeting at a shingle become candidates if their sizes, the positions
   of the shingle, and the sizes of the parts into which fixed pivots cut
   both sets still allow the threshold.  Each candidate pair is verified once
   against the full sets.
4. A shingle shared by many sets is not expanded into all its pairs.  Its pivot is the
   set whose shingles are the most common ones: among near copies the text that the
   others vary, which is similar to nearly all of them.  Each set is first compared
   with the most common pivot that it meets.  Linked sets merge into components.  Sets
   that can no longer reach the threshold with any other component at a shingle leave
   it, and the pairs that still lie in different components are compared: while they
   are many, with a growing number of members of the largest component at the
   shingle, then all of them.

Shingles and sets are compared by 64-bit hashes.

Defined cases: A-Z equal a-z; a text with fewer than five words has its whole
word sequence as its only shingle; null, empty and blank texts have no shingles
and link with nothing; repeated rows are linked like any copies; other columns
are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexiscan.llm.components import components
from lexiscan.llm.textblocks import blocks, mix, shingles
from lexiscan.sources.sinks import materialize

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
PARTS = 32
#: Pairs across components are all compared once they are at most this many per row that they come from.
PAIRS_PER_ROW = 64
#: Shingles listed with their counts, 12 bytes each: the most frequent ones.
LISTED = 1 << 20
#: Bytes of text whose shingles one task counts, and shingle hashes that a task holds before it hands them on.
RANGE_BYTES = 1 << 25
HELD = 1 << 21
#: Documents looked up by broadcasting their ids, two numbers each.
BROADCAST_ROWS = 1_000_000


def _fingerprints(row: np.ndarray, h: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and order-free fingerprint of the shingle set of each row."""
    bounds = np.searchsorted(row, np.arange(rows + 1))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(h ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)])
    size = np.diff(bounds)
    return size, mix(total[bounds[1:]] - total[bounds[:-1]] + size.astype(np.uint64)).view(np.int64)


def _profile(words: int, ranges: int):
    """Per document its set; now and then, for each range of hashes, the 32-bit places in it that occurred."""

    def hand_on(held):
        places = np.sort(np.concatenate(held)) if held else np.zeros(0, np.uint64)
        cuts = np.searchsorted(places, np.arange(ranges + 1, dtype=np.uint64) << np.uint64(32))
        parts = [places[i:j].astype(np.uint32).tobytes() for i, j in zip(cuts[:-1], cuts[1:])]
        return pa.record_batch(
            {
                "doc_id": pa.nulls(ranges, pa.int64()),
                "set_id": pa.nulls(ranges, pa.int64()),
                "size": pa.nulls(ranges, pa.int64()),
                "parts": pa.nulls(ranges, pa.list_(pa.int32())),
                "range": pa.array(range(ranges), pa.int32()),
                "places": pa.array(parts, pa.binary()),
            }
        )

    def run(batches):
        held, count = [], 0
        for batch in batches:
            for block in blocks(batch["text"]):
                row, h = shingles(block, words)
                held.append(_places(h, ranges))
                count += len(h)
                size, key = _fingerprints(row, h, block.rows)
                part = np.bincount(row * PARTS + (h % np.uint64(PARTS)).astype(np.int64), minlength=block.rows * PARTS)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(block.first, block.rows),
                        "set_id": key,
                        "size": size,
                        "parts": pa.ListArray.from_arrays(
                            np.arange(block.rows + 1, dtype=np.int32) * PARTS, part.astype(np.int32)
                        ),
                        "range": pa.nulls(block.rows, pa.int32()),
                        "places": pa.nulls(block.rows, pa.binary()),
                    }
                )
                if count >= HELD:
                    yield hand_on(held)
                    held, count = [], 0
        yield hand_on(held)

    return run


def _places(h: np.ndarray, ranges: int) -> np.ndarray:
    """Hashes spread over ``ranges`` times 2**32 places: far more than there are shingles, so two rarely share one."""
    return (h >> np.uint64(32)) % np.uint64(ranges) << np.uint64(32) | h & np.uint64(0xFFFFFFFF)


def _frequent(table: pa.Table) -> pa.Table:
    """The places of one range that occurred more than twice, with their counts, at most ``LISTED``."""
    found = np.sort(np.frombuffer(b"".join(table["places"].to_pylist()), np.uint32))
    first = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else np.zeros(0, np.int64)
    count = np.diff(np.append(first, len(found)))
    often = np.flatnonzero(count > 2)
    if len(often) > LISTED:
        often = often[np.argpartition(-count[often], LISTED)[:LISTED]]
    at = np.uint64(table["range"][0].as_py()) << np.uint64(32) | found[first[often]].astype(np.uint64)
    return pa.table({"place": at.view(np.int64), "n": count[often]})


def _listed(profile: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Places of the most frequent shingles, sorted, with their counts: as many as fit into ``LISTED``."""
    counted = profile.where(F.col("range").isNotNull()).select("range", "places").groupBy("range")
    often = materialize(counted.applyInArrow(_frequent, "place bigint, n bigint"), "frequent")
    least, room = 0, LISTED
    for n, shingles_with_n in often.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        room -= shingles_with_n
        if room < 0:
            break
        least = n
    top = often.where(F.col("n") >= least).toArrow() if least else often.limit(0).toArrow()
    order = np.argsort(top["place"].to_numpy())
    return top["place"].to_numpy()[order].view(np.uint64), top["n"].to_numpy()[order]


class _Counts:
    """How often each shingle occurs: looked up in the list of frequent ones, 0 for all others."""

    def __init__(self, listed: tuple[np.ndarray, np.ndarray], ranges: int):
        self.known, self.n = listed
        self.ranges = ranges
        # A bit of the hash decides nearly all lookups before the search.
        self.maybe = np.zeros(1 << 24, bool)
        self.maybe[self._bits(self.known)] = True

    @staticmethod
    def _bits(places: np.ndarray) -> np.ndarray:
        return (places & np.uint64(0xFFFFFF)).astype(np.int64)

    def of(self, h: np.ndarray) -> np.ndarray:
        places, out = _places(h, self.ranges), np.zeros(len(h), np.int64)
        asked = np.flatnonzero(self.maybe[self._bits(places)])
        at = np.minimum(np.searchsorted(self.known, places[asked]), len(self.known) - 1)
        out[asked] = np.where(self.known[at] == places[asked], self.n[at], 0) if len(asked) else 0
        return out


def _prefixes(words: int, percent: int, ranges: int, listed):
    """The leading shingles of each different set of a batch, rarest first, with their positions."""

    def run(batches):
        counts = _Counts(listed.value, ranges)
        for batch in batches:
            seen = np.zeros(0, np.int64)
            for block in blocks(batch["text"]):
                row, h = shingles(block, words)
                size, key = _fingerprints(row, h, block.rows)
                new = np.zeros(block.rows, bool)
                new[np.unique(key, return_index=True)[1]] = True
                new &= ~np.isin(key, seen) & (size > 0)
                seen = np.concatenate([seen, key[new]])
                row, h = row[new[row]], h[new[row]]
                n = counts.of(h)
                # Mean number of binary digits of the counts, in thousandths: whole numbers, so equal sets agree.
                common = np.bincount(row, np.frexp(n)[1], block.rows).astype(np.int64) * 1000 // np.maximum(size, 1)
                order = np.lexsort((h, n, row))
                row, h = row[order], h[order]
                position = np.arange(len(row)) - np.searchsorted(row, np.arange(block.rows))[row]
                lead = size - (size * percent + 99) // 100 + 1
                keep = position < lead[row]
                row, h, position = row[keep], h[keep], position[keep]
                yield pa.record_batch(
                    {"token": h.view(np.int64), "id": key[row], "size": size[row], "at": position, "common": common[row]}
                )

    return run


def _possible(met: DataFrame, percent: int) -> DataFrame:
    """Those pairs of sets that met at a shingle and can still reach the threshold.

    Length filter: the smaller set has at least the threshold's share of the larger.
    Positional filter: what follows the shingle in both sets is enough for the overlap they need.
    """
    least = F.ceil((F.col("left_size") + F.col("right_size")) * percent / F.lit(100 + percent))
    sizes = F.least("left_size", "right_size") * 100 >= F.greatest("left_size", "right_size") * percent
    rest = F.least(F.col("left_size") - F.col("left_at"), F.col("right_size") - F.col("right_at"))
    return met.where(F.col("left_id") != F.col("right_id")).where(sizes & (rest >= least))


def _pairs(met: DataFrame) -> DataFrame:
    """Different pairs ``a < b`` of the sets that met."""
    return met.select(F.least("left_id", "right_id").alias("a"), F.greatest("left_id", "right_id").alias("b")).distinct()


def _undecided(placed: DataFrame, percent: int) -> DataFrame:
    """Rows of sets that can still reach the threshold with a set of another component (``root``) at their shingle.

    By the positional filter, a set's place at a shingle bounds the size of the sets it can be similar to.  So the
    smallest size and the largest bound among the other components decide, and no pairs are formed.
    """
    bound = (F.col("size") - F.col("at")) * (100 + percent) - F.col("size") * percent
    bounded = placed.withColumn("bound", bound)
    by_root = bounded.groupBy("token", "root").agg((F.min("size") * percent).alias("least"), F.max("bound").alias("most"))

    def of_others(column, order):
        first = Window.partitionBy("token").orderBy(order, "root")
        return F.when(F.row_number().over(first) == 1, F.lead(column).over(first)).otherwise(F.first(column).over(first))

    others = by_root.select(
        "token", "root", of_others("least", F.asc("least")).alias("least"), of_others("most", F.desc("most")).alias("most")
    )
    met = bounded.join(others.where("least is not null"), ["token", "root"])
    return met.where((F.col("least") <= F.col("bound")) & (F.col("size") * percent <= F.col("most"))).select(*placed.columns)


def _side(rows: DataFrame, name: str) -> DataFrame:
    """Rows of a shingle table with their columns named for one side of a pair."""
    return rows.select("token", *(F.col(c).alias(f"{name}_{c}") for c in ("id", "size", "at", "root")))


class _Verifier:
    """Checks candidate pairs against the full shingle sets."""

    def __init__(self, documents: DataFrame, sets: DataFrame, words: int, percent: int):
        self.documents, self.sets, self.words, self.percent = documents, sets, words, percent

    def _members(self, pairs: DataFrame) -> DataFrame:
        """``set_id, shingles`` of the sets in ``pairs``, each computed from one document that has it."""
        ids = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        chosen = materialize(self.sets.join(ids, "set_id").select("doc_id", "set_id"), "chosen")
        if chosen.count() <= BROADCAST_ROWS:  # else the texts are shuffled to them
            chosen = F.broadcast(chosen)
        texts = self.documents.select("doc_id", "text").join(chosen, "doc_id").select("set_id", "text")
        words = self.words

        def run(batches):
            for batch in batches:
                for block in blocks(batch["text"]):
                    row, h = shingles(block, words)
                    bounds = np.searchsorted(row, np.arange(block.rows + 1)).astype(np.int32)
                    _, key = _fingerprints(row, h, block.rows)
                    right = key == batch["set_id"].slice(block.first, block.rows).to_numpy()
                    found = pa.record_batch({"set_id": key, "shingles": pa.ListArray.from_arrays(bounds, h.view(np.int64))})
                    yield found.filter(pa.array(right))

        return texts.mapInArrow(run, "set_id bigint, shingles array<bigint>").dropDuplicates(["set_id"])

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs (``a, b``) whose sets reach the threshold."""
        part = lambda side: self.sets.select(F.col("set_id").alias(side), F.col("size").alias(f"{side}_n"), F.col("parts").alias(f"{side}_parts"))
        bound = F.expr("aggregate(zip_with(a_parts, b_parts, (x, y) -> least(x, y)), 0, (s, x) -> s + x)")
        reach = lambda overlap: overlap * 100 >= (F.col("a_n") + F.col("b_n") - overlap) * self.percent
        possible = materialize(pairs.join(part("a"), "a").join(part("b"), "b").where(reach(bound)).select("a", "b", "a_n", "b_n"), "pairs")
        members = materialize(self._members(possible), "sets")
        side = lambda x: members.select(F.col("set_id").alias(x), F.col("shingles").alias(f"{x}_set"))
        overlap = F.size(F.array_intersect("a_set", "b_set"))
        return materialize(possible.join(side("a"), "a").join(side("b"), "b").where(reach(overlap)).select("a", "b"), "links")


def similar_documents(documents: DataFrame, percent: int = THRESHOLD_PERCENT, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``documents`` (``doc_id, text``).

    ``component_id`` is the smallest ``doc_id`` reachable over links, itself included.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    ranges = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES
    schema = "doc_id bigint, set_id bigint, size bigint, parts array<int>, range int, places binary"
    profile = materialize(texts.mapInArrow(_profile(words, ranges), schema), "profile")
    members = profile.where(F.col("range").isNull()).select("doc_id", "set_id", "size", "parts")
    sets = materialize(
        members.where("size > 0")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("parts").alias("parts")),
        "sets",
    )
    listed = spark.sparkContext.broadcast(_listed(profile))
    schema = "token bigint, id bigint, size bigint, at bigint, common bigint"
    prefixes = texts.mapInArrow(_prefixes(words, percent, ranges, listed), schema)

    by_common = Window.partitionBy("token").orderBy(F.desc("common"), "id")
    marked = prefixes.select(
        "*",
        F.lag("id").over(by_common).alias("previous"),
        F.lead("id").over(by_common).alias("next"),
        F.first(F.struct("id", "size", "at", "common")).over(by_common).alias("pivot"),
    )
    shared = materialize(
        marked.where("(previous is not null or next is not null) and not (previous <=> id)").drop("previous", "next"),
        "shared",
    )
    verifier = _Verifier(texts, sets, words, percent)
    with_pivot = shared.select(
        *(F.col(f"pivot.{c}").alias(f"left_{c}") for c in ("id", "size", "at", "common")),
        *(F.col(c).alias(f"right_{c}") for c in ("id", "size", "at")),
    )
    nearest = _possible(with_pivot, percent).groupBy("right_id").agg(F.max(F.struct("left_common", "left_id")).alias("pivot"))
    tried = materialize(_pairs(nearest.select("right_id", "pivot.left_id")), "pairs")
    roots = materialize(components(verifier.links(tried)), "roots")
    undecided, members_tried = shared.drop("pivot"), 16
    fruitless = last = False
    while not last:
        placed = undecided.drop("root").join(roots.select(F.col("vertex").alias("id"), "root"), "id", "left")
        undecided = materialize(_undecided(placed.withColumn("root", F.coalesce("root", "id")), percent), "undecided")
        by_root = undecided.groupBy("token", "root").agg(F.count(F.lit(1)).alias("n"))
        total, same = F.sum("n"), F.sum(F.col("n") * F.col("n"))
        split = by_root.groupBy("token").agg(
            F.max_by("root", F.struct("n", "root")).alias("largest"), total.alias("rows"), ((total * total - same) / 2).alias("crossing")
        )
        rows, crossing = split.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.coalesce(F.sum("crossing"), F.lit(0))).first()
        if not rows:
            break
        last = fruitless or crossing <= PAIRS_PER_ROW * rows
        if last:
            met = _side(undecided, "left").join(_side(undecided, "right"), "token").where("left_id < right_id")
        else:
            by_common = Window.partitionBy("token").orderBy(F.desc("common"), "id")
            pivots = undecided.join(split, "token").where("root = largest").withColumn("place", F.row_number().over(by_common))
            met = _side(pivots.where(F.col("place") <= members_tried), "left").join(_side(undecided, "right"), "token")
        fresh = _pairs(_possible(met.where("left_root <> right_root"), percent)).join(tried, ["a", "b"], "left_anti")
        fresh = materialize(fresh, "pairs")
        found = verifier.links(fresh)
        fruitless = found.isEmpty()
        if not fruitless:
            known = roots.select(F.col("vertex").alias("a"), F.col("root").alias("b"))
            roots = materialize(components(known.unionByName(found)), "roots")
        tried = tried.unionByName(fresh)
        members_tried *= 16
    roots = roots.withColumnRenamed("vertex", "set_id")
    grouped = sets.select("set_id", "doc_id").join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    placed = grouped.join(smallest, "root").select("set_id", "component_id")
    return members.join(placed, "set_id", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
