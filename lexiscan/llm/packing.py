"""Pack tokenized documents into training sequences of several permitted lengths.

Documents are cut into pieces no longer than the longest sequence, and pieces
are packed longest first: each goes to the open bin with the least free space
that holds it.  If none does, a new bin opens in the size that costs least per
token it can still be filled with.  At the end every bin shrinks to the smallest
permitted length that holds its contents.

Pieces of one length are interchangeable, so the packing is planned on counts by
length: a table as long as the longest sequence, whatever the corpus.  Spark
counts the pieces, numbers them within their length and looks up their places.
The ids are stored once and shuffled once, to their sequences.

:func:`write_sequences` then brings the ids of each sequence together and writes them to
Arrow files, one permitted length per file, in the layout that
:class:`lexiscan.llm.token_files.SequenceReader` reads.  Beside ``ids`` and ``mask`` (false on
padding), ``piece`` numbers the pieces of a sequence from 1, so that attention can stop at their borders.

Defined cases: a null or empty text has its end id only and is packed like any
piece; repeated rows are packed one by one; null ids sort first; an empty table gives
no rows; other columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexiscan.llm.textblocks import blocks
from lexiscan.llm.token_files import SEQUENCES_PER_BATCH, _encoder, _file_system
from lexiscan.operators.ordering import row_number_gapless
from lexiscan.sources.sinks import materialize

LENGTHS = (512, 1024, 2048, 4096)


def sequence_cost(length: int) -> float:
    """Cost of one training sequence in token units: its tokens, attention over them, and a fixed part."""
    return length + length * length / 16384 + 64


@dataclass(frozen=True)
class Placement:
    """Pieces ``first .. first + count - 1`` of one length: ``each`` to a bin, from ``offset`` on."""

    length: int
    first: int
    count: int
    bin: int
    each: int
    offset: int


def plan_bins(counts: dict[int, int], lengths: tuple[int, ...] = LENGTHS, cost=sequence_cost):
    """Best-fit-decreasing plan for ``counts`` pieces by length.

    Returns the placements and, as ``(first bin, bins, tokens in each)``, the contents of all bins.
    """
    open_groups: list[tuple[int, int, int, int]] = []  # free space, first bin, bins, tokens used
    full: list[tuple[int, int, int]] = []
    placements: list[Placement] = []
    left = sum(length * n for length, n in counts.items())
    next_bin = 0
    for length in sorted(counts, reverse=True):
        first, n = 0, counts[length]
        while n:
            at = bisect_left(open_groups, (length,))
            if at < len(open_groups):
                free, start, bins, used = open_groups.pop(at)
            else:
                fits = [c for c in lengths if c >= length]
                free = min(fits, key=lambda c: cost(c) / min(c, left))
                start, bins, used = next_bin, -(-n // (free // length)), 0
                next_bin += bins
            each = min(free // length, n)
            taken = min(bins, n // each)
            placements.append(Placement(length, first, taken * each, start, each, used))
            for group in ((free - each * length, start, taken, used + each * length), (free, start + taken, bins - taken, used)):
                if group[2]:
                    if group[0]:
                        insort(open_groups, group)
                    else:
                        full.append(group[1:])
            first, n, left = first + taken * each, n - taken * each, left - taken * each * length
    return placements, sorted(full + [g[1:] for g in open_groups])


class PieceCounter:
    """Numbers the pieces of each length among the documents that one task reads."""

    def __init__(self, longest: int):
        self.longest, self.whole, self.rest = longest, 0, np.zeros(longest, np.int64)

    def before(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each document, earlier pieces of the longest length, and earlier ones as long as its shorter last piece."""
        whole, rest = sizes // self.longest, sizes % self.longest
        wholes = self.whole + np.cumsum(whole) - whole
        order = np.argsort(rest, kind="stable")
        like = np.empty(len(sizes), np.int64)
        like[order] = self.rest[rest[order]] + np.arange(len(sizes)) - np.searchsorted(rest[order], rest[order])
        self.whole += int(whole.sum())
        self.rest += np.bincount(rest, minlength=self.longest)
        return wholes, like


def encoded(documents: DataFrame, tokenizer: str, end_id: int, longest: int) -> DataFrame:
    """``doc_id, n_tokens, ids`` of each row, the ids as raw bytes with ``end_id`` last.

    ``task`` numbers the task that read the row; ``wholes`` and ``like`` count the pieces
    before it in that task, as in :class:`PieceCounter`.
    """

    def encode(batches):
        encoder, counter = _encoder(tokenizer), PieceCounter(longest)
        for batch in batches:
            for block in blocks(batch["text"]):
                ids, count = encoder.encode(block, end_id)
                stops = np.append(0, np.cumsum(count) * ids.itemsize).astype(np.int32)
                raw = pa.Array.from_buffers(pa.binary(), block.rows, [None, pa.py_buffer(stops), pa.py_buffer(ids.tobytes())])
                names = {c: batch[c].slice(block.first, block.rows) for c in ("task", "doc_id")}
                wholes, like = counter.before(np.asarray(count, np.int64))
                numbers = {"n_tokens": pa.array(count, pa.int64()), "wholes": pa.array(wholes), "like": pa.array(like)}
                yield pa.record_batch(names | numbers | {"ids": raw})

    kind = documents.schema["doc_id"].dataType.simpleString()
    read = documents.select(F.spark_partition_id().alias("task"), "doc_id", "text")
    return read.mapInArrow(encode, f"task int, doc_id {kind}, n_tokens bigint, wholes bigint, like bigint, ids binary")


def cut_pieces(sizes: DataFrame, longest: int) -> DataFrame:
    """One row per piece of each row of ``sizes``: its columns, ``piece_start`` and ``piece_tokens``."""
    starts = F.sequence(F.lit(0).cast("bigint"), F.col("n_tokens") - 1, F.lit(longest).cast("bigint"))
    pieces = sizes.where("n_tokens > 0").select("*", F.explode(starts).alias("piece_start"))
    return pieces.withColumn("piece_tokens", F.least(F.col("n_tokens") - F.col("piece_start"), F.lit(longest)))


def numbered_pieces(texts: DataFrame, longest: int) -> DataFrame:
    """The pieces of the stored table ``texts`` (from :func:`encoded`) with their ``number`` within their length, from 1.

    A piece's number is its place in its task after the pieces of earlier tasks.  Only these
    sums, at most ``longest`` a task, are sent to all tasks; the ids stay where they are.
    """
    pieces = cut_pieces(texts, longest)
    earlier = Window.partitionBy("piece_tokens").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    held = pieces.groupBy("task", "piece_tokens").agg(F.count(F.lit(1)).alias("held"))
    bases = held.select("task", "piece_tokens", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("base"))
    place = F.when(F.col("piece_tokens") == longest, F.col("wholes") + F.expr(f"piece_start div {longest}")).otherwise(F.col("like"))
    return pieces.join(F.broadcast(bases), ["task", "piece_tokens"]).withColumn("number", F.col("base") + place + 1)


def pack(sizes: DataFrame, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Place each document of ``sizes`` (``doc_id, n_tokens``) in sequences.

    One row per piece: ``doc_id, piece_start, piece_tokens`` (the ids of the document it
    holds), ``bin``, ``bin_start`` (where it lies in the sequence) and ``bin_length``.
    """
    sizes = materialize(sizes, "sizes")  # numbering reads its rows twice, and they may come from a tokenizer
    pieces = cut_pieces(sizes.select("doc_id", "n_tokens"), max(lengths)).drop("n_tokens")
    return place(row_number_gapless(pieces, ["doc_id", "piece_start"], partition_by=["piece_tokens"], out="number"), lengths)


def place(numbered: DataFrame, lengths: tuple[int, ...]) -> DataFrame:
    """Replace the ``number`` of each piece within its length by its ``bin``, ``bin_start`` and ``bin_length``."""
    spark = numbered.sparkSession
    counts = {r["piece_tokens"]: r["count"] for r in numbered.groupBy("piece_tokens").count().collect()}
    placements, bins = plan_bins(counts, lengths)

    places = spark.createDataFrame(
        [(p.length, p.first, p.first + p.count, p.bin, p.each, p.offset) for p in placements],
        "length bigint, first bigint, stop bigint, first_bin bigint, each bigint, offset bigint",
    )
    contents = spark.createDataFrame(
        [(start, start + n, min(c for c in lengths if c >= used)) for start, n, used in bins if used],
        "low_bin bigint, high_bin bigint, bin_length int",
    )
    # Both tables are bounded by the permitted lengths, not by the corpus.
    rank = F.col("number") - 1
    found = numbered.join(
        F.broadcast(places), (F.col("piece_tokens") == F.col("length")) & (rank >= F.col("first")) & (rank < F.col("stop"))
    )
    found = found.select(
        *(c for c in numbered.columns if c != "number"),
        (F.col("first_bin") + F.floor((rank - F.col("first")) / F.col("each"))).alias("bin"),
        (F.col("offset") + (rank - F.col("first")) % F.col("each") * F.col("length")).alias("bin_start"),
    )
    return found.join(F.broadcast(contents), (F.col("bin") >= F.col("low_bin")) & (F.col("bin") < F.col("high_bin"))).drop(
        "low_bin", "high_bin"
    )


class PackedFile:
    """Writes sequences of one length, each made of pieces, to an Arrow file."""

    def __init__(self, path: str, dtype: np.dtype, length: int):
        self.path = path
        system, name = _file_system(path)
        system.create_dir(name.rpartition("/")[0], recursive=True)
        kinds = {"ids": pa.from_numpy_dtype(dtype), "mask": pa.bool_(), "piece": pa.uint16()}
        self.schema = pa.schema({column: pa.list_(kind, length) for column, kind in kinds.items()})
        self.sink = system.open_output_stream(name)
        self.writer = pa.ipc.new_file(self.sink, self.schema, options=pa.ipc.IpcWriteOptions(compression="zstd"))
        self.ids = np.zeros((SEQUENCES_PER_BATCH, length), dtype)
        self.piece = np.zeros((SEQUENCES_PER_BATCH, length), np.uint16)
        self.sequences = 0

    def start(self) -> None:
        """Begin the next sequence."""
        if self.sequences and self.sequences % SEQUENCES_PER_BATCH == 0:
            self._flush(SEQUENCES_PER_BATCH)
        self.sequences += 1
        self.pieces = 0

    def put(self, start: int, ids: np.ndarray) -> None:
        at = (self.sequences - 1) % SEQUENCES_PER_BATCH
        self.pieces += 1
        self.ids[at, start : start + len(ids)] = ids
        self.piece[at, start : start + len(ids)] = self.pieces

    def _flush(self, rows: int) -> None:
        ids, piece = self.ids[:rows].ravel(), self.piece[:rows].ravel()
        length = self.ids.shape[1]
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(values), length) for values in (ids, piece > 0, piece)]
        self.writer.write_batch(pa.record_batch(columns, schema=self.schema))
        self.ids[:], self.piece[:] = 0, 0

    def close(self) -> None:
        self._flush((self.sequences - 1) % SEQUENCES_PER_BATCH + 1)
        self.writer.close()
        self.sink.close()


def write_sequences(documents: DataFrame, tokenizer: str, path: str, end_id: int, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Tokenize and pack ``documents`` (``doc_id, text``), write the sequences under ``path`` and return their index.

    The index has the columns of :func:`pack`, and for each piece the ``file`` and the number
    of the ``sequence`` in it.  Only files that the index names belong to the result.
    """
    texts = materialize(encoded(documents, tokenizer, end_id, max(lengths)), "encoded")
    places = place(numbered_pieces(texts, max(lengths)), lengths)
    width = F.expr("octet_length(ids) div n_tokens")
    cut = F.substring("ids", (F.col("piece_start") * width + 1).cast("int"), (F.col("piece_tokens") * width).cast("int"))
    index = ["doc_id", "piece_start", "piece_tokens", "bin", "bin_start", "bin_length"]
    pieces = places.select(*index, cut.alias("ids"))

    def write(batches):
        file, length, current = None, None, None
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("bin", "bin_start", "bin_length", "piece_tokens", "ids")))
            names, numbers = [], []
            for number, start, size, tokens, raw in rows:
                if size != length:
                    if file:
                        file.close()
                    dtype = np.dtype(f"u{len(raw) // tokens}")
                    file, length = PackedFile(f"{path}/{size}-{uuid4().hex}.arrow", dtype, size), size
                if number != current:
                    file.start()
                    current = number
                file.put(start, np.frombuffer(raw, file.ids.dtype))
                names.append(file.path)
                numbers.append(file.sequences - 1)
            found = {"file": pa.array(names, pa.string()), "sequence": pa.array(numbers, pa.int64())}
            yield pa.record_batch({c: batch[c] for c in index} | found)
        if file:
            file.close()

    together = pieces.repartition("bin").sortWithinPartitions("bin_length", "bin", "bin_start")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema if f.name != "ids")
    return materialize(together.mapInArrow(write, f"{kinds}, file string, sequence bigint"), "packed_index")
