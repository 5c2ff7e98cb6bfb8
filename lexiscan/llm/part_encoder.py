"""Encode texts part by part, each different part once."""

from __future__ import annotations

import numpy as np

from lexiscan.llm.textblocks import Block, Words, gather

KNOWN_PARTS = 1_000_000


class PartEncoder:
    """Base of encoders whose ids for a text are those of its parts, joined.

    Ids of known parts are kept by the part's hash: at most ``KNOWN_PARTS`` and
    the parts of one more block.
    """

    def __init__(self, dtype):
        self.dtype = np.dtype(dtype)
        self._forget()

    def parts(self, block: Block) -> Words:
        """Cut the rows of a block into parts."""
        raise NotImplementedError

    def ids_of(self, parts: list[bytes]) -> list[list[int]]:
        """Encode different parts."""
        raise NotImplementedError

    def _forget(self) -> None:
        self.hash = np.zeros(0, np.uint64)
        self.at = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, self.dtype)

    def _learn(self, block: Block, start: np.ndarray, stop: np.ndarray, h: np.ndarray) -> None:
        data = block.data.tobytes()
        ids = self.ids_of([data[a:b] for a, b in zip(start, stop)])
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        at = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.fromiter((i for part in ids for i in part), self.dtype, int(size.sum()))])
        where = np.searchsorted(self.hash, h)
        self.hash, self.at, self.size = (np.insert(a, where, b) for a, b in ((self.hash, h), (self.at, at), (self.size, size)))

    def encode(self, block: Block, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows, each closed with ``end_id`` if given, and how many each row has."""
        w = self.parts(block)
        h, first, which = np.unique(w.hash, return_index=True, return_inverse=True)
        if len(self.hash) > KNOWN_PARTS:
            self._forget()
        new = ~np.isin(h, self.hash, assume_unique=True)
        if new.any():
            self._learn(block, w.start[first[new]], w.stop[first[new]], h[new])
        at = np.searchsorted(self.hash, h)[which]
        size = self.size[at]
        ids = gather(self.ids, self.at[at], size)
        total = np.concatenate([[0], np.cumsum(size)])
        per_row = total[w.bounds[1:]] - total[w.bounds[:-1]]
        if end_id is None:
            return ids, per_row
        closed = np.full(len(ids) + block.rows, end_id, self.dtype)
        closed[np.arange(len(ids)) + np.repeat(np.arange(block.rows), per_row)] = ids
        return closed, per_row + 1
