"""Word-list jobs: the lookup table and the checks that keep the lists healthy.

Word lists are small, fixed-size inputs (a few thousand lines).  Every job
here is still an ordinary DataFrame plan, so the same code runs whether the
lists come from text files or from ``(word, line_no)`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscan.functions.text import RT_TAILS, is_blank


def _tagged(pos: DataFrame, neg: DataFrame) -> DataFrame:
    return pos.select("word", "line_no", F.lit("positive").alias("list")).unionByName(
        neg.select("word", "line_no", F.lit("negative").alias("list"))
    )


def lexicon_load(pos: DataFrame, neg: DataFrame) -> DataFrame:
    """One row per distinct line value over both lists: ``word, is_pos, is_neg``.

    Lines are taken verbatim (no trim, no case change, no comment syntax);
    repeated lines collapse to one row and a word on both lists has both flags.
    """
    tagged = pos.select("word", F.lit(True).alias("p"), F.lit(False).alias("n")).unionByName(
        neg.select("word", F.lit(False).alias("p"), F.lit(True).alias("n"))
    )
    return tagged.groupBy("word").agg(F.bool_or("p").alias("is_pos"), F.bool_or("n").alias("is_neg"))


def lexicon_conflicts(pos: DataFrame, neg: DataFrame) -> DataFrame:
    """Values that are a line of both lists, with the first line number in each."""
    p = pos.groupBy("word").agg(F.min("line_no").alias("positive_line_no"))
    n = neg.groupBy("word").agg(F.min("line_no").alias("negative_line_no"))
    return p.join(n, "word", "inner").select("word", "positive_line_no", "negative_line_no")


def lexicon_dead_entries(pos: DataFrame, neg: DataFrame) -> DataFrame:
    """Lines that can never equal a post token under the default cleaning rules.

    Tokens are non-empty runs of ASCII letters in which no R or T is followed by
    another letter.  Reason, first that applies: ``empty``, ``non_letter``,
    ``rt_tail``.
    """
    w = F.col("word")
    reason = (
        F.when(w == "", F.lit("empty"))
        .when(w.rlike("[^A-Za-z]"), F.lit("non_letter"))
        .when(w.rlike(RT_TAILS), F.lit("rt_tail"))
    )
    return (
        _tagged(pos, neg)
        .dropDuplicates(["list", "line_no"])
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("list", "line_no", "word", "reason")
    )


def lexicon_validation(pos: DataFrame, neg: DataFrame) -> DataFrame:
    """Line-by-line issues: ``blank``, ``padded``, ``not_lower``, ``repeated``, ``on_both``."""
    lines = _tagged(pos, neg).dropDuplicates(["list", "line_no"])
    first_seen = lines.groupBy("list", "word").agg(F.min("line_no").alias("_first"))
    lists_of_word = lines.groupBy("word").agg(F.collect_set("list").alias("_lists"))
    w = F.col("word")
    blank = is_blank(w)
    issues = F.array(
        F.when(blank, F.lit("blank")),
        F.when(~blank & (w.rlike(r"(?U)^[\s\p{Z}]") | w.rlike(r"(?U)[\s\p{Z}]$")), F.lit("padded")),
        F.when(w != F.lower(w), F.lit("not_lower")),
        F.when(F.col("line_no") > F.col("_first"), F.lit("repeated")),
        F.when(F.size("_lists") > 1, F.lit("on_both")),
    )
    return (
        lines.join(first_seen, ["list", "word"])
        .join(lists_of_word, "word")
        .select("list", "line_no", "word", F.explode(F.array_compact(issues)).alias("issue"))
    )
