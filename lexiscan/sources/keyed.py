"""Keyed tables on plain Parquet folders, where a merge writes only what it changes.

A table is a folder of numbered steps, ``change-<n>`` and ``base-<n>``.  Each merge adds
a change with its new rows.  Readers take the newest base and all later changes, and
fold the rows of each key into one.  :meth:`KeyedTable.compact` writes that result as a new base,
so that reads stay fast; it is a job of its own, to be run as often as changes pile up.

A step counts once its ``_SUCCESS`` marker exists, so a job that dies while writing
changes nothing, and the next one writes over what it left.  Steps behind the newest base are
no longer read; remove them once no reader can be using them.  One writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscan.sources.sinks import file_system

_STEP = re.compile(r"^(change|base)-(\d+)$")
_VERSION, _DELETED = "_version", "_deleted"


class KeyedTable:
    """A table at ``path`` with one or more ``parts``, each a name and the function that folds its rows.

    A fold gets the rows of several steps and returns one row per key with the same columns.  It must not
    depend on their order, nor on how often some of them were folded before.  A part whose
    keys never come twice has the fold ``None``.
    """

    def __init__(self, spark: SparkSession, path: str, parts: dict[str, Callable[[DataFrame], DataFrame] | None]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.parts = parts

    def steps(self) -> list[tuple[int, str]]:
        """Number and folder of the newest base and of all later changes."""
        fs, root = file_system(self.spark, self.path)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            match = _STEP.match(status.getPath().getName())
            if match and fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.append((int(match[2]), match[1]))
        base = max((n for n, kind in found if kind == "base"), default=-1)
        return [(n, f"{self.path}/{kind}-{n:09d}") for n, kind in sorted(found) if n > base or (n, kind) == (base, "base")]

    def rows(self, part: str) -> DataFrame | None:
        """The rows of all current steps, not folded; ``None`` for a table that was never written."""
        folders = [f"{folder}/{part}" for _, folder in self.steps()]
        return self.spark.read.parquet(*folders) if folders else None

    def read(self, part: str) -> DataFrame | None:
        """One row per key."""
        rows, fold = self.rows(part), self.parts[part]
        return fold(rows) if fold and rows is not None and len(self.steps()) > 1 else rows

    def next_step(self) -> int:
        return max((n for n, _ in self.steps()), default=-1) + 1

    def _write(self, kind: str, step: int, parts: dict[str, DataFrame]) -> None:
        folder = f"{self.path}/{kind}-{step:09d}"
        for name, rows in parts.items():
            rows.write.mode("overwrite").parquet(f"{folder}/{name}")
        # A first or a compacted step always counts; a change without rows is left for the next one to write over.
        first = kind == "base" or step == 0
        if first or any(not self.spark.read.parquet(f"{folder}/{name}").isEmpty() for name in parts):
            fs, marker = file_system(self.spark, f"{folder}/_SUCCESS")
            fs.create(marker, True).close()

    def change(self, parts: dict[str, DataFrame]) -> None:
        """Add a step with the new rows of every part; each part has one row per key."""
        self._write("change", self.next_step(), parts)

    def compact(self) -> None:
        """Fold all steps into a new base.  What readers see stays the same."""
        if len(self.steps()) > 1:
            self._write("base", self.next_step(), {name: self.read(name) for name in self.parts})


class LatestRows:
    """A :class:`KeyedTable` of plain rows, where the latest row of a ``key`` replaces all earlier ones."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.key = key
        self.table = KeyedTable(spark, path, {"rows": self._latest})

    def _latest(self, rows: DataFrame) -> DataFrame:
        others = F.struct(*(c for c in rows.columns if c != self.key))
        latest = rows.groupBy(self.key).agg(F.max_by(others, _VERSION).alias("r"))
        return latest.select(*(c if c == self.key else F.col(f"r.{c}").alias(c) for c in rows.columns))

    def keys(self) -> DataFrame | None:
        """``key`` of every row ever written, deleted ones too."""
        rows = self.table.rows("rows")
        return None if rows is None else rows.select(self.key)

    def read(self) -> DataFrame | None:
        rows = self.table.read("rows")
        return None if rows is None else rows.where(~F.col(_DELETED)).drop(_VERSION, _DELETED)

    def _change(self, rows: DataFrame, deleted: bool) -> None:
        step = F.lit(self.table.next_step()).cast("bigint")
        self.table.change({"rows": rows.withColumns({_VERSION: step, _DELETED: F.lit(deleted)})})

    def put(self, rows: DataFrame) -> None:
        """Insert or replace rows; each key comes once."""
        self._change(rows, deleted=False)

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows of ``keys`` that the table has; only the fact is kept.

        After :meth:`compact` no current step has their contents, but the steps before still do.
        """
        current = self.read()
        if current is None:
            return
        gone = current.join(keys.select(self.key).distinct(), self.key, "left_semi")
        blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in current.schema if f.name != self.key]
        self._change(gone.select(self.key, *blank).select(*current.columns), deleted=True)

    def compact(self) -> None:
        self.table.compact()
