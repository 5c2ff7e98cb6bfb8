"""Tokenize documents into Arrow files of equal-length sequences.

Documents are encoded in ``doc_id`` order, closed with an end id and laid end to
end.  Each file holds record batches with two fixed-size-list columns: ``ids``
(the sequences, in the narrowest unsigned type that holds the vocabulary) and
``mask`` (false on the padding after the last document of a file).  The Arrow file
format has a footer, so any sequence is reached without reading the others, and
local files are memory-mapped without copying.

Every range partition writes its own files and returns one index row per
document.  A repeated or speculative task writes under a new name; only files
named by the index that Spark committed belong to the result.

Defined cases: a null or empty text has only the end id; rows that repeat a
``doc_id`` follow each other; null ids come first; an empty table writes no files;
other columns are ignored.
"""

from __future__ import annotations

import os
import uuid
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexiscan.llm.part_encoder import PartEncoder
from lexiscan.llm.textblocks import Block, Words, blocks, words
from lexiscan.sources.sinks import materialize, work_dir

SEQUENCE = 2048
SEQUENCES_PER_BATCH = 64


class WordEncoder(PartEncoder):
    """Encodes with a tokenizer that drops white space and joins nothing across it.

    For such a tokenizer the ids of a text are those of its words, one after the other.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        super().__init__(np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)

    def parts(self, block: Block) -> Words:
        return words(block)

    def ids_of(self, parts: list[bytes]) -> list[list[int]]:
        encoded = self.tokenizer.encode_batch_fast([p.decode() for p in parts], add_special_tokens=False)
        return [e.ids for e in encoded]


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _arrow_name(path: str) -> str:
    """Spark's name of a location as Arrow writes it: its S3 schemes, and mounted ``dbfs:`` folders."""
    for scheme, name in (("s3a://", "s3://"), ("s3n://", "s3://"), ("dbfs:/", "/dbfs/")):
        if path.startswith(scheme):
            return name + path[len(scheme) :]
    return path


def _file_system(path: str) -> tuple[pa.fs.FileSystem, str]:
    path = _arrow_name(path)
    return pa.fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (pa.fs.LocalFileSystem(), path)


class SequenceWriter:
    """Appends ids to one Arrow file as sequences of ``length``."""

    def __init__(self, path: str, dtype, length: int = SEQUENCE):
        system, name = _file_system(path)
        system.create_dir(name.rpartition("/")[0], recursive=True)
        self.length, self.dtype = length, np.dtype(dtype)
        self.schema = pa.schema(
            {"ids": pa.list_(pa.from_numpy_dtype(self.dtype), length), "mask": pa.list_(pa.bool_(), length)}
        )
        self.sink = system.open_output_stream(name)
        self.writer = pa.ipc.new_file(self.sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.written = self.count = 0

    def append(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.count += len(ids)
        full = self.length * SEQUENCES_PER_BATCH
        if self.count - self.written >= full:
            ids = np.concatenate(self.waiting)
            stop = len(ids) // full * full
            for at in range(0, stop, full):
                self._write(ids[at : at + full], full)
            self.waiting = [ids[stop:]]

    def _write(self, ids: np.ndarray, real: int) -> None:
        mask = pa.array(np.arange(len(ids)) < real)
        columns = [pa.FixedSizeListArray.from_arrays(a, self.length) for a in (pa.array(ids), mask)]
        self.writer.write_batch(pa.record_batch(columns, schema=self.schema))
        self.written += real

    def close(self) -> None:
        ids = np.concatenate([*self.waiting, np.zeros(0, self.dtype)])
        if len(ids):
            self._write(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self.writer.close()
        self.sink.close()


class SequenceReader:
    """Random access to the ids and sequences of one file."""

    def __init__(self, path: str):
        system, name = _file_system(path)
        local = isinstance(system, pa.fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(name) if local else system.open_input_file(name))
        self.length = self.file.schema.field("ids").type.list_size
        self.number, self.batch = -1, None

    def _ids(self, number: int) -> np.ndarray:
        if number != self.number:
            self.number, self.batch = number, self.file.get_batch(number)
        return self.batch["ids"].flatten().to_numpy()

    def ids(self, position: int, count: int) -> np.ndarray:
        """``count`` ids from ``position`` on."""
        full, parts = self.length * SEQUENCES_PER_BATCH, []
        while count > 0:
            part = self._ids(position // full)[position % full : position % full + count]
            parts.append(part)
            position, count = position + len(part), count - len(part)
        return parts[0] if len(parts) == 1 else np.concatenate(parts)

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence."""
        batch = self.file.get_batch(number // SEQUENCES_PER_BATCH)
        return tuple(batch[c][number % SEQUENCES_PER_BATCH].values.to_numpy(zero_copy_only=False) for c in ("ids", "mask"))


def write_token_files(documents: DataFrame, tokenizer: str, path: str, end_id: int, length: int = SEQUENCE) -> DataFrame:
    """Write the token files under ``path`` and return their index.

    ``doc_id, file, part, position, n_tokens``: the document's ids start at
    ``position`` of ``file``; files follow each other by ``part``.
    """

    def write(batches):
        part = TaskContext.get().partitionId()
        name = f"{path}/part-{part:06d}-{uuid.uuid4().hex}.arrow"
        encoder, writer = _encoder(tokenizer), None
        for batch in batches:
            for block in blocks(batch["text"]):
                writer = writer or SequenceWriter(name, encoder.dtype, length)
                position = writer.count
                ids, count = encoder.encode(block, end_id)
                writer.append(ids)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(block.first, block.rows),
                        "file": pa.array([name] * block.rows),
                        "part": pa.array(np.full(block.rows, part), pa.int32()),
                        "position": position + np.cumsum(count) - count,
                        "n_tokens": count,
                    }
                )
        if writer:
            writer.close()

    kind = documents.schema["doc_id"].dataType.simpleString()
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    index = ordered.mapInArrow(write, f"doc_id {kind}, file string, part int, position bigint, n_tokens bigint")
    return materialize(index, "token_index")


def token_digests(index: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document, read back from the files in ``index``.

    ``start`` counts the ids of all documents before; the checksum covers the ids as little-endian 32-bit numbers.
    """

    def read(batches):
        name, reader = None, None
        for batch in batches:
            sums = []
            for file, position, count in zip(*(batch[c].to_pylist() for c in ("file", "position", "n_tokens"))):
                if file != name:
                    name, reader = file, SequenceReader(file)
                sums.append(zlib.crc32(reader.ids(position, count).astype("<u4").tobytes()))
            yield pa.record_batch(
                {c: batch[c] for c in ("doc_id", "part", "position", "n_tokens")} | {"ids_crc32": pa.array(sums, pa.int64())}
            )

    kind = index.schema["doc_id"].dataType.simpleString()
    spread = index.repartitionByRange("part", "position").sortWithinPartitions("part", "position")
    sums = spread.mapInArrow(read, f"doc_id {kind}, part int, position bigint, n_tokens bigint, ids_crc32 bigint")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return sums.join(parts, "part").select(
        "doc_id", (F.col("base") + F.col("position")).alias("start"), "n_tokens", "ids_crc32"
    )


def default_folder(documents: DataFrame) -> str:
    """A new folder for token files under the session's shared checkpoint folder."""
    return work_dir(documents.sparkSession, "tokens")
