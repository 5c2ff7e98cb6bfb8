"""Shared ground of the vector operators: usable rows, and queries held against all of them in blocks.

A stated query set meets every row, yet neither side is ever gathered whole.
The queries are cut into slices of bounded size; one pass over the table
serves one slice, with the slice as a broadcast variable.  A task walks its rows
in blocks and keeps a few results per query, so its memory does not depend on
the table, and each pass is written before the next begins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscan.sources.sinks import materialize

#: Vector components that a task works on at once (8 bytes each).
BLOCK_VALUES = 1 << 21
#: Vector components in one slice of queries (8 bytes each).
SLICE_VALUES = 1 << 22
#: Whole numbers up to here are exact in double precision.
EXACT = 1 << 53


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str, *others: str) -> DataFrame:
    """``id, vector`` and ``others`` of the rows whose vector is whole: not null, all entries finite.

    Rows without an id are left out.  Rows that share an id count once, with the smallest
    vector.  The table is written once, spread evenly over tasks.
    """
    vector = F.col(vector_column)
    finite = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    rows = vectors.where(F.col(id_column).isNotNull() & vector.isNotNull() & finite)
    value = F.struct(vector.alias("vector"), *(F.col(c) for c in others))
    spark = vectors.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    spread = rows.select(F.col(id_column).cast("bigint").alias("id"), value.alias("v")).repartition(tasks, "id")
    return materialize(spread.groupBy("id").agg(F.min("v").alias("v")).select("id", "v.*"), "vectors")


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column as one double matrix; shorter vectors are padded with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    size = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    width = int(size.max(initial=0))
    if len(flat) == len(size) * width:
        return flat.reshape(len(size), width)
    out = np.zeros((len(size), width))
    out[np.arange(width) < size[:, None]] = flat
    return out


def whole_steps(vectors: np.ndarray, steps: int) -> np.ndarray:
    """Each component ``c`` as the whole number ``floor(steps * c)``, still as doubles."""
    return np.floor(steps * vectors)


def row_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join small Arrow batches into blocks of about ``BLOCK_VALUES`` components, sorted by id."""
    held, count = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            count += len(batch["vector"].flatten())
        if count >= BLOCK_VALUES:
            yield pa.Table.from_batches(held).sort_by("id")
            held, count = [], 0
    if held:
        yield pa.Table.from_batches(held).sort_by("id")


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores of each row with their ids, ties to smaller ids; ``-inf`` marks no entry."""
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def check_exact(queries: np.ndarray, rows: np.ndarray, limit: int = EXACT) -> None:
    """Fail, as an overflowing sum does, if inner products could leave the exact whole numbers."""
    width = min(queries.shape[1], rows.shape[1])
    if np.abs(queries[:, :width]).max(0, initial=0) @ np.abs(rows[:, :width]).max(0, initial=0) >= limit:
        raise OverflowError("inner products are too large to be exact; scale the vectors down")


def passes(queries: DataFrame, rows: DataFrame, search: Callable, schema: str) -> DataFrame:
    """Union of ``search(slice)`` over ``rows`` for every slice of ``queries`` (``id, vector, ...``).

    ``search`` takes the broadcast slice, an Arrow table, and gives the function for ``mapInArrow``.
    """
    spark = rows.sparkSession
    count, width = queries.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    slices = max(1, -(-count * max(width, 1) // SLICE_VALUES))
    found = spark.createDataFrame([], schema)
    for i in range(slices):
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(slices)) == i).toArrow()
        if part.num_rows:
            shared = spark.sparkContext.broadcast(part.sort_by("id"))
            found = found.unionByName(materialize(rows.mapInArrow(search(shared), schema), "found"))
            shared.unpersist()
    return found
