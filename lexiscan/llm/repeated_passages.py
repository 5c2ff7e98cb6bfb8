"""Remove passages that an earlier document already has.

Every byte covered by a ``length``-byte string that also starts in a document
with a smaller ``doc_id`` goes.  Strings are judged on the input texts, matches
never cross documents, and every whole text takes part.

The strings are found through a sparse suffix array over UTF-8 bytes:

1. *Anchors.*  Of the 16-byte starts inside each ``length``-byte string, the one
   with the smallest hash is its anchor.  Equal strings have their anchor at
   the same place, so one suffix for about every 18 bytes stands for all strings.
2. *Screening.*  Only anchors whose first 16 bytes occur in two documents or more
   go on.  Just their hashes are shuffled, one packed row per batch and bucket.
3. *Suffix buckets.*  Splitters sampled from the texts range-partition the remaining
   suffixes, with the few bytes before them, by their leading bytes; in a large
   corpus each range is divided further by a hash of those bytes, so a bucket
   stays as small as in a small one.  Each bucket sorts its strings by multikey quicksort, eight bytes at a time, and
   the smallest ``doc_id`` of each run of equal strings wins.
4. *Across boundaries.*  A start so frequent that it would fill more than one
   bucket is cut into its single strings, which are spread by their hash, so
   equal strings meet in one bucket whichever side of a boundary they come from.

A batch sends one copy of equal contexts and settles the others itself, which
keeps the traffic of a passage found in a third of all documents small.

Defined cases: null and short texts have nothing removed; documents with a null
``doc_id`` keep everything and count as no earlier document; rows that repeat a
``doc_id`` with the same text get the same result; other columns are ignored.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscan.llm.textblocks import Block, blocks, gather, ranges, string_buffers
from lexiscan.sources.sinks import materialize

LENGTH = 50
START = 16
#: Text behind one screening bucket or suffix bucket.
BUCKET_BYTES = 1 << 20
#: Starts sampled for each bucket, and at most from one document.
BUCKET_SAMPLES = 16
SAMPLED_STARTS = 32
#: Documents sampled in any case, and ranges of leading bytes at most.
SAMPLED_DOCUMENTS = 2000
MAX_RANGES = 4096
_SMALL_BLOCK = 1 << 18
#: Names of the joined columns, unlikely to clash with one of the documents.
ANCHORS, SPANS = "__shared_anchors", "__repeated_spans"


def anchors(block: Block, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all ``length``-byte strings of a block.

    Returns, per anchor: its row, its byte position, the first and last string
    start that it stands for, and the hash of its first 16 bytes.
    """
    n = len(block.data) - length + 1
    none = np.zeros(0, np.int64)
    if n <= 0:
        return none, none, none, none, none.astype(np.uint64)
    at = np.arange(len(block.data) - START + 1)
    h = ranges(block, at, at + START)
    bits = np.uint64(len(h).bit_length())
    key = (h >> bits << bits) | at.astype(np.uint64)
    width, span = length - START + 1, 1
    while span * 2 <= width:
        key = np.minimum(key[:-span], key[span:])
        span *= 2
    if span < width:
        key = np.minimum(key[: len(key) - (width - span)], key[width - span :])
    chosen = (key & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)[:n]
    row = np.repeat(np.arange(block.rows), np.diff(block.offsets))
    inside = row[:n] == row[length - 1 :]
    start = np.flatnonzero(inside)
    chosen, row = chosen[start], row[start]
    new = np.ones(len(start), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    return row[first], chosen[first], start[first], start[last[: len(first)]], h[chosen[first]]


def _pack(bucket: np.ndarray, columns: dict[str, np.ndarray], texts: np.ndarray | None = None) -> pa.RecordBatch:
    """One row per bucket, with the values that belong to it as raw bytes.

    With ``texts``, column ``bytes`` has the ranges of it that ``at`` and ``size`` name.
    """
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    columns = {name: values[order] for name, values in columns.items()}
    edges = np.append(np.flatnonzero(np.append(len(bucket) > 0, bucket[1:] != bucket[:-1])), len(bucket))
    parts = list(zip(edges[:-1], edges[1:]))
    packed = {"bucket": pa.array(bucket[edges[:-1]], pa.int64())}
    at = None if texts is None else columns.pop("at")
    for name, values in columns.items():
        packed[name] = pa.array([values[a:b].tobytes() for a, b in parts], pa.binary())
    if at is not None:
        size = columns["size"]
        packed["bytes"] = pa.array([gather(texts, at[a:b], size[a:b]).tobytes() for a, b in parts], pa.binary())
    return pa.record_batch(packed)


def _parts(batches, size: int = 8 << 20):
    """Slices of whole rows of about ``size`` bytes of text, which bounds what a task holds at once."""
    for batch in batches:
        for block in blocks(batch["text"], size):
            yield batch.slice(block.first, block.rows)


def _joined(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), kind)


def _repeats(h: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose hash two documents or more have, and the first row of each hash."""
    order = np.lexsort((doc, h))
    h, doc = h[order], doc[order]
    new = np.append(len(h) > 0, h[1:] != h[:-1])[: len(h)]
    group = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(h))[: len(first)] - 1
    many = doc[first] != doc[last]
    shared, leads = np.zeros(len(h), bool), np.zeros(len(h), bool)
    shared[order], leads[order] = many[group], new
    return shared, leads


def _earliest(h: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """The smallest document that has each row's hash."""
    order = np.lexsort((doc, h))
    new = np.append(len(h) > 0, h[order][1:] != h[order][:-1])[: len(h)]
    least = np.empty(len(h), np.int64)
    least[order] = doc[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
    return least


def _screen(length: int, buckets: int):
    """Anchor hashes by bucket.  Anchors that the batch itself shows to be shared go to a negative bucket."""

    def run(batches):
        for batch in _parts(batches):
            ids = batch["doc_id"].to_numpy()
            found = [(ids[b.first + r], a - b.offsets[r], h) for b in blocks(batch["text"], _SMALL_BLOCK) for r, a, _, _, h in [anchors(b, length)]]
            if not found:
                continue
            doc, at, h = (np.concatenate(x) for x in zip(*found))
            shared, leads = _repeats(h, doc)
            send = leads | ~shared
            bucket = (h % np.uint64(buckets)).astype(np.int64)
            both = np.concatenate([np.flatnonzero(send), np.flatnonzero(shared)])
            to = np.concatenate([bucket[send], -1 - doc[shared] % buckets])
            yield _pack(to, {"hash": h[both], "doc": doc[both], "at": at[both].astype(np.int32)})

    return run


def _shared(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """The anchors of one bucket that two documents or more have."""
    doc, at = _joined(table, "doc", np.int64), _joined(table, "at", np.int32)
    if key[0].as_py() >= 0:
        keep, _ = _repeats(_joined(table, "hash", np.uint64), doc)
        doc, at = doc[keep], at[keep]
    return pa.table({"doc_id": doc, "at": at})


def _leading(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one number that sorts like them."""
    value = np.zeros(len(at), np.uint64)
    for i in range(8):
        value = value << np.uint64(8) | data[at + i].astype(np.uint64)
    return value


def _sample(length: int):
    def run(batches):
        for batch in batches:
            for block in blocks(batch["text"], _SMALL_BLOCK):
                row, at, _, _, h = anchors(block, length)
                order = np.lexsort((h, row))
                place = np.arange(len(row)) - np.searchsorted(row, row)
                at = at[order][place < SAMPLED_STARTS]
                yield pa.record_batch({"lead": _leading(block.data, at).view(np.int64)})

    return run


def splitters(documents: DataFrame, length: int, rows: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Range edges over leading bytes, and the starts that alone fill more than one bucket.

    The sample grows with the number of buckets.  Spark finds both results in it, so only
    at most ``MAX_RANGES`` edges and the frequent starts, fewer than buckets, reach the driver.
    """
    wanted = max(SAMPLED_DOCUMENTS, buckets * BUCKET_SAMPLES // SAMPLED_STARTS)
    chosen = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, rows // wanted))) == 0)
    leads = materialize(chosen.mapInArrow(_sample(length), "lead bigint"), "sampled_starts")
    parts = min(buckets, MAX_RANGES)
    cuts = [i / parts for i in range(1, parts)] or [0.5]
    # The sign bit is turned, so that signed numbers sort like the bytes.
    signed = F.col("lead").bitwiseXOR(F.lit(-(1 << 63)))
    count, edges = leads.agg(F.count("lead"), F.percentile_approx(signed, cuts, 10 * MAX_RANGES)).first()
    many = F.count(F.lit(1))
    frequent = leads.groupBy("lead").agg(many.alias("n")).where(
        (F.col("n") >= BUCKET_SAMPLES) & (F.col("n") * buckets > count)
    )
    starts = np.array([r["lead"] for r in frequent.select("lead").collect()], np.int64).view(np.uint64)
    top = np.uint64(1 << 63)
    return np.unique(np.array(edges or [], np.int64).view(np.uint64) ^ top), np.sort(starts)


def _contexts(length: int, buckets: int, cuts):
    """The surviving suffixes with the bytes before them, by suffix bucket."""

    def run(batches):
        edges, frequent = cuts.value
        parts = -(-buckets // (len(edges) + 1))
        for batch in _parts(b.filter(b["doc_id"].is_valid()) if b["doc_id"].null_count else b for b in batches):
            ids, kept = batch["doc_id"].to_numpy(), batch[ANCHORS]
            out = []
            for block in blocks(batch["text"], _SMALL_BLOCK):
                row, at, low, high, _ = anchors(block, length)
                mine = kept.slice(block.first, block.rows)
                wanted = mine.flatten().to_numpy() + np.repeat(block.offsets[:-1], mine.value_lengths().to_numpy())
                use = np.isin(at, wanted)
                row, at, low, high = row[use], at[use], low[use], high[use]
                if not len(row):
                    continue
                lead = _leading(block.data, at)
                share = (ranges(block, at, at + 8) % np.uint64(parts)).astype(np.int64)
                bucket = np.searchsorted(edges, lead, "right").astype(np.int64) * parts + share
                spread = np.isin(lead, frequent)
                if spread.any():
                    n = np.where(spread, high - low + 1, 1)
                    part = np.repeat(np.arange(len(row)), n)
                    step = np.arange(len(part)) - np.repeat(np.cumsum(n) - n, n)
                    low = low[part] + step
                    high = np.where(spread[part], low, high[part])
                    single = (ranges(block, low, low + length) % np.uint64(buckets)).astype(np.int64)
                    bucket, row = np.where(spread[part], (len(edges) + 1) * parts + single, bucket[part]), row[part]
                size = high - low + length
                h = ranges(block, low, low + size)
                lead = np.repeat(at, n) if spread.any() else at
                out.append((bucket, ids[block.first + row], low - block.offsets[row], size, lead - low, h, block.base + low))
            if not out:
                continue
            bucket, doc, start, size, lead, h, at = (np.concatenate(x) for x in zip(*out))
            # Of equal contexts only the smallest document's are sent; the others are settled here.
            settled = doc > _earliest(h, doc)
            data, _ = string_buffers(batch["text"])
            columns = {"doc": doc, "start": start.astype(np.int32), "size": size.astype(np.int32), "lead": lead.astype(np.int32)}
            yield _pack(bucket[~settled], {name: v[~settled] for name, v in columns.items()} | {"at": at[~settled]}, data)
            if settled.any():
                own = _pack(-1 - doc[settled] % buckets, {name: v[settled] for name, v in columns.items()})
                yield own.append_column("bytes", pa.array([b""] * own.num_rows, pa.binary()))

    return run


def equal_runs(columns: list[np.ndarray]) -> np.ndarray:
    """Group number of each row of equal keys, where a key is several machine words.

    Multikey quicksort over words: all rows are sorted by the first word, and
    only rows still tied with another go on to the next.
    """
    n = len(columns[0])
    group = np.zeros(n, np.int64)
    live, total = np.arange(n), 1
    for word in columns:
        if not len(live):
            break
        w, g = word[live], group[live]
        order = np.lexsort((w, g))
        live, w, g = live[order], w[order], g[order]
        new = np.append(True, (w[1:] != w[:-1]) | (g[1:] != g[:-1]))
        number = np.cumsum(new) - 1
        group[live] = total + number
        total += number[-1] + 1
        live = live[np.bincount(number)[number] > 1]
    return group


def _earlier(length: int):
    """Byte ranges of one suffix bucket that a smaller document also has."""

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        doc = _joined(table, "doc", np.int64)
        start, size, lead = (_joined(table, c, np.int32).astype(np.int64) for c in ("start", "size", "lead"))
        whole = np.ones(len(doc), bool)
        ranges_found = []
        if key[0].as_py() >= 0:
            data = np.append(_joined(table, "bytes", np.uint8), np.zeros(8, np.uint8))
            block, at = Block(0, 0, data, np.array([0, len(data)])), np.cumsum(size) - size
            # A context that a smaller document has as well goes whole.  Of the others, those sort on
            # whose start also stands in a different context.
            context = ranges(block, at, at + size)
            whole = doc > _earliest(context, doc)
            first = ranges(block, at + lead, at + lead + START)
            rest = np.flatnonzero(~whole)
            pairs = np.unique(np.stack([first[rest], context[rest]]), axis=1)[0]
            value, count = np.unique(pairs, return_counts=True)
            rest = rest[np.isin(first[rest], value[count > 1])]
            if len(rest):
                ranges_found.append(_sorted_matches(data, doc[rest], start[rest], at[rest], size[rest], length))
        ranges_found.append((doc[whole], start[whole], start[whole] + size[whole]))
        doc, start, stop = (np.concatenate(x) for x in zip(*ranges_found))
        return pa.table({"doc_id": doc, "start": start.astype(np.int32), "stop": stop.astype(np.int32)})

    return run


def _sorted_matches(data, doc, start, at, size, length) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort all ``length``-byte strings of the contexts; ranges whose strings a smaller document has."""
    n = size - length + 1
    owner = np.repeat(np.arange(len(doc)), n)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    place = at[owner] + step
    words = [_leading(data, place + i) for i in range(0, length - 7, 8)]
    if length % 8:
        words.append(_leading(data, place + length - 8))
    group = equal_runs(words)
    least = np.full(group.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, group, doc[owner])
    gone = np.flatnonzero(least[group] < doc[owner])
    new = np.append(True, (np.diff(gone) != 1) | (np.diff(owner[gone]) != 0))[: len(gone)]
    first, last = gone[new], gone[np.append(np.flatnonzero(new)[1:], len(gone))[: new.sum()] - 1]
    return doc[owner[first]], start[owner[first]] + step[first], start[owner[last]] + step[last] + length




def _remains(text: str | None, spans: list[dict] | None) -> tuple[int, int, bytes]:
    """Bytes of a text, number of merged ranges, and the bytes outside of them."""
    data = (text or "").encode()
    merged: list[list[int]] = []
    for a, b in sorted((s["start"], min(s["stop"], len(data))) for s in spans or []):
        if merged and a <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], b)
        elif a < b:
            merged.append([a, b])
    edges = [0, *(x for span in merged for x in span), len(data)]
    return len(data), len(merged), b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def _digests(batches):
    for batch in batches:
        rows = [_remains(*row) for row in zip(batch["text"].to_pylist(), batch[SPANS].to_pylist())]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array([n for n, _, _ in rows], pa.int64()),
                "n_removed": pa.array([n - len(left) for n, _, left in rows], pa.int64()),
                "n_spans": pa.array([spans for _, spans, _ in rows], pa.int64()),
                "kept_sha256": pa.array([hashlib.sha256(left).hexdigest() for _, _, left in rows], pa.string()),
            }
        )


def _rewrite(batches):
    for batch in batches:
        texts = [
            _remains(text, spans)[2].decode(errors="ignore") if spans else text
            for text, spans in zip(batch["text"].to_pylist(), batch[SPANS].to_pylist())
        ]
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type)).drop_columns([SPANS])


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.withColumn("doc_id", F.col("doc_id").cast("bigint"))


def removed_ranges(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, start, stop``: byte ranges (they may overlap) that an earlier document also has."""
    spark = documents.sparkSession
    keyed = _keyed(documents)
    texts = keyed.where("doc_id is not null").select("doc_id", "text")
    rows, size = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES, 1)
    cuts = spark.sparkContext.broadcast(splitters(texts, length, rows, buckets))
    hashes = texts.mapInArrow(_screen(length, buckets), "bucket bigint, hash binary, doc binary, at binary")
    shared = materialize(hashes.groupBy("bucket").applyInArrow(_shared, "doc_id bigint, at int"), "anchors")
    by_doc = shared.groupBy("doc_id").agg(F.collect_list("at").alias(ANCHORS))
    # All columns come along: the same shuffle of the documents then also serves the join with the ranges.
    found = keyed.join(by_doc, "doc_id", "left").withColumn(ANCHORS, F.coalesce(ANCHORS, F.array().cast("array<int>")))
    contexts = found.mapInArrow(_contexts(length, buckets, cuts), "bucket bigint, doc binary, start binary, size binary, lead binary, bytes binary")
    return contexts.groupBy("bucket").applyInArrow(_earlier(length), "doc_id bigint, start int, stop int")


def _with_spans(documents: DataFrame, length: int) -> DataFrame:
    spans = removed_ranges(documents, length).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias(SPANS))
    return _keyed(documents).join(spans, "doc_id", "left")


def removal_digests(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for each row of ``documents`` (``doc_id, text``).

    ``kept_sha256`` is the digest of the remaining bytes, joined.
    """
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    return _with_spans(documents.select("doc_id", "text"), length).mapInArrow(_digests, schema)


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``documents`` with repeated passages cut out of ``text``; all other columns stay.

    Where a cut parts a character, the rest of its bytes goes too.
    """
    joined = _with_spans(documents, length)
    return joined.mapInArrow(_rewrite, joined.drop(SPANS).schema).select(*documents.columns)
