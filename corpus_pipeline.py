"""From raw documents to packed training sequences, one written stage after another.

``STAGES`` lists the stages in order.  Each takes the documents that the one
before kept, and all but the last return the same columns.  Rows without a
``doc_id`` cannot be told apart by the grouping stages and stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscan.llm import exact_dedup, packing, quality_classifier, queries, repeated_passages, similarity_join
from lexiscan.sources.sinks import materialize, work_dir


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    scores = quality_classifier.quality_scores(docs, queries.training_labels(spark, sf_dir))
    return _without(docs, scores.where("score < 0.5"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each set of equal texts; rows repeated whole count as one."""
    copies = exact_dedup.exact_duplicates(docs)
    return _without(docs, copies.where("not kept")).dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    groups = similarity_join.similar_documents(docs)
    return _without(docs, groups.where("component_id <> doc_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has."""
    cut = repeated_passages.without_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences in files, and the place of every piece of a document in them."""
    return packing.write_sequences(docs, queries.default_tokenizer(), work_dir(spark, "sequences"), end_id=2)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``, writing each one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
