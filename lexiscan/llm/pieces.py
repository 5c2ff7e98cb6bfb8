"""Encode texts into SentencePiece ids and decode them again.

The segmentation is the one with the highest sum of piece scores (Viterbi), with
single bytes for what no piece covers.  A text is read as a stream: only
positions within the longest piece can still be continued, and as soon as the
best paths to all of them share a boundary, the ids before it are final and
leave the window.

Pieces never continue past a space, so every word is such a shared boundary.
Short parts between spaces are therefore segmented many at a time and their ids
reused; longer ones go through the stream.

A space is part of the text here, so decoding restores every text exactly, also
one that contains the character that pieces use for a space.

Defined cases: null and empty texts have no ids; other texts start with a space
that decoding drops again; repeated rows are encoded one by one; columns other
than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscan.llm.part_encoder import PartEncoder
from lexiscan.llm.textblocks import Block, Words, blocks, gather, ranges

SHORT = 48
CHECK_EVERY = 256


class PieceEncoder(PartEncoder):
    """Viterbi segmentation with the pieces and scores of a SentencePiece model."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        super().__init__(np.int32)
        self.piece: dict[bytes, tuple[float, int]] = {}
        self.texts = [b""] * size
        single: dict[int, int] = {}
        for i in range(size):
            name = model.id_to_piece(i)
            if model.is_byte(i):
                single[int(name[1:-1], 16)] = i
                self.texts[i] = bytes([int(name[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.texts[i] = name.replace("▁", " ").encode()
                self.piece[self.texts[i]] = (model.get_score(i), i)
        last = min(score for score, _ in self.piece.values()) - 10
        for byte, i in single.items():
            self.piece.setdefault(bytes([byte]), (last, i))
        self.longest = max(map(len, self.piece))
        if any(b" " in p.lstrip(b" ") for p in self.piece):
            raise ValueError("pieces that continue past a space are not supported")
        self.joined = np.frombuffer(b"".join(self.texts), np.uint8)
        self.text_size = np.array([len(t) for t in self.texts])
        self.text_at = np.cumsum(self.text_size) - self.text_size
        keys = sorted(self.piece)
        table = Block(0, 0, np.frombuffer(b"".join(keys), np.uint8), np.zeros(2, np.int64))
        stop = np.cumsum([len(k) for k in keys])
        h = ranges(table, np.append(0, stop[:-1]), stop)
        order = np.argsort(h)
        self.key_hash = h[order]
        self.key_score = np.array([self.piece[k][0] for k in keys])[order]
        self.key_id = np.array([self.piece[k][1] for k in keys])[order]

    def stream(self, chunks: Iterable[bytes]) -> Iterator[int]:
        """Ids of a text that arrives in chunks, each as soon as it is final."""
        text, best, back = b"", [0.0], [(0, -1)]  # of the window that begins at the last final boundary

        def settle(live: set[int]) -> int:
            while len(live) > 1:
                top = max(live)
                live.remove(top)
                live.add(back[top][0])
            return live.pop()

        def final(stop: int) -> list[int]:
            ids = []
            while stop:
                stop, i = back[stop]
                ids.append(i)
            return ids[::-1]

        for chunk in chunks:
            for byte in range(0, len(chunk), CHECK_EVERY):
                text += chunk[byte : byte + CHECK_EVERY]
                for end in range(len(best), len(text) + 1):
                    score, link = -np.inf, (0, -1)
                    for start in range(end - 1, max(end - self.longest, 0) - 1, -1):
                        found = self.piece.get(text[start:end])
                        if found and best[start] + found[0] > score:
                            score, link = best[start] + found[0], (start, found[1])
                    best.append(score)
                    back.append(link)
                cut = settle(set(range(max(0, len(text) - self.longest + 1), len(text) + 1)))
                yield from final(cut)
                text, best = text[cut:], best[cut:]
                back = [(0, -1), *((start - cut, i) for start, i in back[cut + 1 :])]
        yield from final(len(text))

    def _segment(self, parts: list[bytes]) -> list[list[int]]:
        """The same recurrence for many short parts at once, position by position."""
        size = np.array([len(p) for p in parts])
        width, n = int(size.max()), len(parts)
        rows = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in parts), np.uint8)
        block = Block(0, 0, rows, np.zeros(2, np.int64))
        base = np.arange(n) * width
        best = np.full((width + 1, n), -np.inf)
        start_of, id_of = np.zeros((width + 1, n), np.int32), np.zeros((width + 1, n), np.int32)
        best[0] = 0
        for end in range(1, width + 1):
            live = np.flatnonzero(size >= end)
            lengths = np.arange(1, min(end, self.longest) + 1)
            at = base[live] + end
            h = ranges(block, (at[None, :] - lengths[:, None]).ravel(), np.tile(at, len(lengths)))
            slot = np.minimum(np.searchsorted(self.key_hash, h), len(self.key_hash) - 1)
            score = np.where(self.key_hash[slot] == h, self.key_score[slot], -np.inf).reshape(len(lengths), -1)
            total = score + best[end - lengths][:, live]
            chosen = total.argmax(0)
            column = np.arange(len(live))
            best[end, live] = total[chosen, column]
            start_of[end, live] = end - lengths[chosen]
            id_of[end, live] = self.key_id[slot.reshape(len(lengths), -1)[chosen, column]]
        out, at, rows_left = [[] for _ in parts], size.copy(), np.arange(n)
        while len(rows_left):
            ids, before = id_of[at[rows_left], rows_left], start_of[at[rows_left], rows_left]
            for r, i in zip(rows_left.tolist(), ids.tolist()):
                out[r].append(i)
            at[rows_left] = before
            rows_left = rows_left[before > 0]
        return [ids[::-1] for ids in out]

    def ids_of(self, parts: list[bytes]) -> list[list[int]]:
        out: list[list[int]] = [[]] * len(parts)
        order = sorted((i for i, p in enumerate(parts) if len(p) <= SHORT), key=lambda i: len(parts[i]))
        for at in range(0, len(order), 4096):
            some = order[at : at + 4096]
            for i, ids in zip(some, self._segment([parts[i] for i in some])):
                out[i] = ids
        for i, part in enumerate(parts):
            if len(part) > SHORT:
                out[i] = list(self.stream([part]))
        return out

    def parts(self, block: Block) -> Words:
        """Runs of spaces with the word behind them; the text's own first character begins one too."""
        space = block.data == 32
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        edges = block.offsets[:-1][np.diff(block.offsets) > 0]
        begins[edges] = True
        start = np.flatnonzero(begins)
        stop = np.append(start[1:], len(block.data))[: len(start)]
        bounds = np.searchsorted(start, block.offsets)
        return Words(start, stop, np.repeat(np.arange(block.rows), np.diff(bounds)), ranges(block, start, stop), bounds)

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of a sequence of ids, without the space that encoding puts in front."""
        return gather(self.joined, self.text_at[ids], self.text_size[ids]).tobytes()[1:]


@lru_cache(maxsize=2)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def _spaced(column: pa.Array) -> pa.Array:
    """Texts with a space in front; null and empty ones stay empty."""
    import pyarrow.compute as pc

    text = pc.fill_null(column, "")
    return pc.if_else(pc.equal(text, ""), "", pc.binary_join_element_wise("", text, " "))


def encode(documents: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids`` for each row of ``documents`` (``doc_id, text``)."""

    def run(batches):
        encoder = _encoder(model)
        for batch in batches:
            for block in blocks(_spaced(batch["text"])):
                ids, count = encoder.encode(block)
                cuts = np.concatenate([[0], np.cumsum(count)]).astype(np.int32)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"].slice(block.first, block.rows), "ids": pa.ListArray.from_arrays(cuts, ids)}
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``."""

    def run(batches):
        encoder = _encoder(model)
        for batch in batches:
            texts = [encoder.decode(ids.values.to_numpy()).decode() if ids.is_valid else None for ids in batch["ids"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())})

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, text string")


def round_trip(documents: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids, restored`` for each row of ``documents`` (``doc_id, text``).

    ``restored`` tells whether the decoded ids are the text again (for a null text: empty).
    A text is encoded, decoded and compared in one step, so each core holds one encoder and
    a text travels to it once.
    """

    def run(batches):
        encoder = _encoder(model)
        for batch in batches:
            for block in blocks(_spaced(batch["text"])):
                ids, count = encoder.encode(block)
                cuts = np.concatenate([[0], np.cumsum(count)]).astype(np.int32)
                texts = batch["text"].slice(block.first, block.rows)
                same = [encoder.decode(ids[i:j]).decode() == (t.as_py() or "") for i, j, t in zip(cuts[:-1], cuts[1:], texts)]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(block.first, block.rows),
                        "ids": pa.ListArray.from_arrays(cuts, ids),
                        "restored": pa.array(same, pa.bool_()),
                    }
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, restored boolean")
