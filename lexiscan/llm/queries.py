"""Corpus jobs of ``(spark, root)``: each applies one operator to a whole table under ``root``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscan.llm import (
    exact_dedup,
    hard_negatives,
    packing,
    pieces,
    quality_classifier,
    quality_rules,
    repeated_passages,
    sharding,
    similarity_join,
    token_files,
    topk_search,
    whitening,
)
from lexiscan.sources.sinks import work_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(doc_id: str = "doc_id"):
    """Evaluation fold of a document: 0, 1 or 2; fold 1 is never trained on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3


def training_labels(spark: SparkSession, root: str) -> DataFrame:
    labels = _table(spark, root, "labels")
    return labels.where(_fold() != 1).select("doc_id", F.col("quality").alias("label"))


def default_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text counts, rule outcome and n-gram verdict of every document."""
    documents = _table(spark, root, "documents")
    return quality_rules.apply_rules(documents, quality_rules.train(documents, training_labels(spark, root)))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return similarity_join.similar_documents(_table(spark, root, "documents"))


def exact_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group, size and survivor of equal texts for every document."""
    return exact_dedup.exact_duplicates(_table(spark, root, "documents"))


def balanced_shards(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, shards near equal in bytes."""
    placed = sharding.assign_shards(_table(spark, root, "documents"), shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and spans removed from every document because an earlier one has them."""
    return repeated_passages.removal_digests(_table(spark, root, "documents"))


def quality_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and prediction of every document, with the evaluation fold marked."""
    scores = quality_classifier.quality_scores(_table(spark, root, "documents"), training_labels(spark, root))
    return scores.select(
        "doc_id", (_fold() == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document's ids in token files written from the whole table."""
    documents = _table(spark, root, "documents")
    folder = token_files.default_folder(documents)
    return token_files.token_digests(token_files.write_token_files(documents, default_tokenizer(), folder, end_id=2))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Training sequences of several lengths from all documents, and the place of every piece in their files."""
    return packing.write_sequences(_table(spark, root, "documents"), default_tokenizer(), work_dir(spark, "sequences"), end_id=2)


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    return pieces.round_trip(_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five embeddings with the highest inner product for every 50th one, among all others."""
    found = topk_search.top_k(_table(spark, root, "embeddings"), F.col("id") % 50 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def training_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for the positives of every 100th embedding; every seventh row has the next label."""
    relabelled = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = _table(spark, root, "embeddings").withColumn("label", relabelled)
    return hard_negatives.hard_negatives(rows, F.col("id") % 100 == 0)


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The leading 32 whitened components of every embedding."""
    found = whitening.whiten(_table(spark, root, "embeddings"))
    return found.withColumnRenamed("id", "vec_id").withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
