"""Exact de-duplication of documents through chunk recipes.

A text is cut where its own characters say so, so equal passages give equal
chunks wherever they stand.  The document's recipe is the ordered list of its
chunks' identifiers, a few numbers however long the text is, and equal texts
are found by comparing recipes; the texts themselves stay where they are.

Identifiers are 64-bit hashes, verified on the chunks of every recipe that
occurs twice: chunks of one identifier are compared by content.  Should two
different chunks share an identifier, the documents that hold it are compared
by the SHA-256 of the whole text as well.

Defined cases: A-Z equal a-z and nothing else is folded; null texts equal
empty ones; rows that repeat a ``doc_id`` with the same text share one
decision; of rows with null ``doc_id`` none is preferred over one with an id;
other columns are ignored.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscan.sources.sinks import materialize

#: A chunk ends after 256 characters or more, at the next letter that opens a word after t, n or s; at 8,192 at the latest.
CHUNK = r"(?s).{256,8190}?[tns]\s\S|.{1,8192}"


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def chunks(text: Column) -> Column:
    """Content-defined chunks of a text, in order; joined they give the text again."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def recipes(documents: DataFrame) -> DataFrame:
    """``doc_id, text_sha256, recipe`` of every row: the ordered chunk identifiers of its normalised text."""
    text = documents.select("doc_id", normalised(F.col("text")).alias("text"))
    return text.select(
        "doc_id",
        F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"),
        F.transform(chunks(F.col("text")), lambda c: F.xxhash64(c)).alias("recipe"),
    )


def ambiguous_chunks(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Identifiers that stand for two or more different chunks in the documents ``ids``; normally none."""
    text = documents.select("doc_id", normalised(F.col("text")).alias("text")).join(ids, "doc_id", "left_semi")
    parts = text.select(F.explode(chunks(F.col("text"))).alias("chunk")).select(F.xxhash64("chunk").alias("id"), "chunk")
    return parts.distinct().groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id")


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for each row of ``documents`` (``doc_id, text``).

    Of equal texts the row with the largest ``doc_id`` stays.
    """
    known = materialize(recipes(documents), "recipes")
    size = F.count(F.lit(1)).alias("group_size")
    twice = known.groupBy("recipe").agg(size).where("group_size > 1").select("recipe")
    members = known.join(twice, "recipe").select("doc_id").where("doc_id is not null").distinct()
    ambiguous = materialize(ambiguous_chunks(documents, members), "ambiguous")
    if not ambiguous.isEmpty():
        holders = known.select("recipe", F.explode("recipe").alias("id")).join(ambiguous, "id", "left_semi")
        holders = holders.select("recipe").distinct().withColumn("unsure", F.lit(True))
        known = known.join(holders, "recipe", "left")
    else:
        known = known.withColumn("unsure", F.lit(None).cast("boolean"))
    known = known.withColumn("tie", F.when(F.col("unsure"), F.col("text_sha256")).otherwise(""))
    groups = known.groupBy("recipe", "tie").agg(F.max("doc_id").alias("keep_id"), size)
    return known.join(groups, ["recipe", "tie"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
