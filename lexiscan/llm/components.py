"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscan.sources.sinks import materialize



def _contract(edges: DataFrame, to_larger: bool) -> DataFrame:
    """Hang neighbours on the smallest neighbour: of each vertex's larger ones, or of its smaller ones and itself."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if to_larger else edges
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = both.join(least, "a")
    moved = joined.where(F.col("b") > F.col("a")) if to_larger else joined
    out = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not to_larger:
        out = out.unionByName(least.select("a", F.col("m").alias("b")))
    return out.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``vertex, root`` for every vertex of ``links`` (``a, b``); ``root`` is the smallest vertex reachable.

    Each round lets every vertex hand its larger neighbours, then its smaller
    ones, to the smallest vertex it knows; a chain of n links takes about
    log(n) rounds, a star one.  Only links are moved, each round is written to
    the shared folder, and minima are combined before their shuffle, so a
    vertex with very many links is no hot spot.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges = materialize(edges, "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.expr("sum(cast(xxhash64(a, b) as decimal(38, 0)))")).first()
        if state == before or state[0] == 0:
            break
        before = state
        larger = _contract(edges, True)
        edges = materialize(_contract(larger, False), "links")
    roots = edges.select(F.col("a").alias("vertex"), F.col("b").alias("root"))
    return roots.unionByName(edges.select(F.col("b").alias("vertex"), F.col("b").alias("root"))).distinct()
