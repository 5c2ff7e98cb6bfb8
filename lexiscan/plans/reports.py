"""The four reports, each written as a CSV file, and the entry points that write them all.

Each report is computed once into a table that carries its key column first; the CSV is
written from that table.  The ``*_job`` functions read their tables from ``root``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscan.operators import lexicon as lx
from lexiscan.operators import sentiment as st
from lexiscan.operators import terms as tm
from lexiscan.sources import readers as rd
from lexiscan.operators.ordering import row_number_gapless
from lexiscan.sources.sinks import count_rows, materialize, work_dir, write_csv_report

DEFAULT_FOCUS_TERM = "Canada"

#: CSV columns of each report, and the expressions over its table that order the rows.
LAYOUTS = {
    "sentiment": (st.REPORT_COLUMNS, ["tweetNumber is null", "tweetNumber", "tweet_id"]),
    "idf": (
        ["totalDocuments", "searchQuery", "documentFrequency", "frequencyPerTotalDocuments", "inverseDocumentFrequency"],
        ["term_id"],
    ),
    "frequency": (["articleNumber", "frequency", "totalWordsInArticle"], ["articleNumber"]),
    "article": (["content", "description", "title"], ["article_id"]),
}

#: Reports with a row per search term or fewer, whose texts may hold line breaks.  Cells of the others never do.
WITH_LINE_BREAKS = {"idf", "article"}


def publish(report: DataFrame, name: str, output: str | None) -> DataFrame:
    """Write ``report`` as one CSV file with a header, overwriting the folder ``output``, and return its table.

    Without ``output`` the file goes to a new folder under the session's shared checkpoint folder.
    """
    columns, order = LAYOUTS[name]
    table = materialize(report, name)
    write_csv_report(table, output or work_dir(report.sparkSession, f"{name}_csv"), columns, order)
    return table


def _lexicon(spark: SparkSession, root: str) -> DataFrame:
    return lx.lexicon_load(rd.positive_lexicon(spark, root), rd.negative_lexicon(spark, root))


def sentiment_report_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Numbered sentiment report over the tweets table, written as CSV."""
    return publish(st.sentiment_report(rd.tweets(spark, root), _lexicon(spark, root)), "sentiment", output)


def sentiment_report_folded_job(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment report with tokens lower-cased after the RT rule."""
    return st.sentiment_report(rd.tweets(spark, root), _lexicon(spark, root), fold_case=True)


def sentiment_report_rt_token_job(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment report removing only standalone ``RT`` tokens."""
    return st.sentiment_report(rd.tweets(spark, root), _lexicon(spark, root), rt_rule="token")


def sentiment_by_occurrences_job(spark: SparkSession, root: str) -> DataFrame:
    return st.sentiment_by_occurrences(rd.tweets(spark, root), _lexicon(spark, root))


def idf_report_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Document frequency and IDF of every kept search term over the news corpus, written as CSV."""
    return publish(tm.idf_report(rd.news_responses(spark, root), rd.search_terms(spark, root)), "idf", output)


def frequency_report_job(
    spark: SparkSession, root: str, term: str = DEFAULT_FOCUS_TERM, output: str | None = None
) -> DataFrame:
    """Matches of the focus term: ordinal, occurrences and word count per article, written as CSV."""
    return publish(tm.frequency_report(rd.news_responses(spark, root), term), "frequency", output)


def top_article_report_job(
    spark: SparkSession, root: str, term: str = DEFAULT_FOCUS_TERM, output: str | None = None
) -> DataFrame:
    """The article densest in the focus term, written as CSV."""
    return publish(tm.top_article_report(rd.news_responses(spark, root), term), "article", output)


def term_matches_job(spark: SparkSession, root: str) -> DataFrame:
    return tm.term_matches(rd.news_responses(spark, root), tm.kept_terms(rd.search_terms(spark, root)))


def tf_idf_job(spark: SparkSession, root: str) -> DataFrame:
    return tm.tf_idf(rd.news_responses(spark, root), rd.search_terms(spark, root))


def top_article_by_count_job(spark: SparkSession, root: str) -> DataFrame:
    return tm.top_article_by_count(rd.news_responses(spark, root), rd.search_terms(spark, root))


def top_articles_per_term_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return tm.top_articles_per_term(rd.news_responses(spark, root), rd.search_terms(spark, root), k)


def tf_idf_top_term_per_article_job(spark: SparkSession, root: str) -> DataFrame:
    return tm.tf_idf_top_term_per_article(rd.news_responses(spark, root), rd.search_terms(spark, root))


def search_terms_validation_job(spark: SparkSession, root: str) -> DataFrame:
    return tm.search_terms_validation(rd.search_terms(spark, root))


def write_reports(
    posts: DataFrame, lexicon: DataFrame, responses: DataFrame, search_terms: DataFrame, output_root: str, focus_term: str
) -> dict[str, DataFrame]:
    """Write the four reports as CSV under ``output_root``, a folder each, and return their tables by name."""
    reports = {
        "sentiment": st.sentiment_report(posts, lexicon),
        "idf": tm.idf_report(responses, search_terms),
        "frequency": tm.frequency_report(responses, focus_term),
        "article": tm.top_article_report(responses, focus_term),
    }
    return {name: publish(report, name, f"{output_root.rstrip('/')}/{name}") for name, report in reports.items()}


def analysis_run(
    spark: SparkSession,
    inputs: dict[str, str],
    output_root: str,
    focus_term: str = DEFAULT_FOCUS_TERM,
) -> DataFrame:
    """Run the sentiment job and the term-statistics job and write the four CSV reports.

    ``inputs`` maps ``tweets``, ``positive_lexicon``, ``negative_lexicon``,
    ``news_responses`` and ``search_terms`` to Parquet paths.  Reports go to
    ``<output_root>/sentiment``, ``/idf``, ``/frequency`` and ``/article``,
    each folder overwritten, each one CSV file with a header (also when empty).
    Returns ``report, rows`` read back from what was written.
    """
    needed = ["tweets", "positive_lexicon", "negative_lexicon", "news_responses", "search_terms"]
    absent = [k for k in needed if k not in inputs]
    if absent:
        raise ValueError("analysis_run needs input paths for: " + ", ".join(absent))
    rd.require_inputs({k: inputs[k] for k in needed})

    def load(name: str) -> DataFrame:
        return spark.read.schema(rd.schemas.TABLES[name]).parquet(inputs[name])

    lexicon = lx.lexicon_load(load("positive_lexicon"), load("negative_lexicon"))
    written = write_reports(load("tweets"), lexicon, load("news_responses"), load("search_terms"), output_root, focus_term)
    out = output_root.rstrip("/")
    counts = [
        count_rows(spark, f"{out}/{name}", "csv", name in WITH_LINE_BREAKS).select(F.lit(name).alias("report"), "rows")
        for name in written
    ]
    return reduce(DataFrame.unionByName, counts)


def raw_file_run(
    spark: SparkSession,
    posts_path: str,
    news_path: str,
    positive_path: str,
    negative_path: str,
    search_terms: DataFrame,
    output_root: str,
    focus_term: str = DEFAULT_FOCUS_TERM,
) -> DataFrame:
    """Run both analyses on raw files as a collector leaves them and write the four CSV reports.

    Posts are JSON lines with a ``text``, news responses JSON lines with ``articles``, word lists text
    files with a word per line.  None has ids or times: the order of the lines takes their place.
    Returns ``report, row_no, label, value`` for every data row written.
    """
    rd.require_inputs({"posts": posts_path, "news": news_path, "positive words": positive_path, "negative words": negative_path})
    lexicon = lx.lexicon_load(rd.read_word_list(spark, positive_path), rd.read_word_list(spark, negative_path))
    posts, news = rd.read_raw_posts(spark, posts_path), rd.read_raw_news(spark, news_path)
    written = write_reports(posts, lexicon, news, search_terms, output_root, focus_term)
    rows = {
        "sentiment": (written["sentiment"], "tweetNumber", "polarity", None),
        "idf": (row_number_gapless(written["idf"], ["term_id"]), "row_number", "searchQuery", "documentFrequency"),
        "frequency": (written["frequency"], "articleNumber", None, "frequency"),
        "article": (written["article"].withColumn("row_no", F.lit(1)), "row_no", "title", None),
    }
    column = lambda name, kind: (F.col(name) if name else F.lit(None)).cast(kind)
    lines = [
        table.select(
            F.lit(report).alias("report"),
            column(number, "bigint").alias("row_no"),
            column(label, "string").alias("label"),
            column(value, "double").alias("value"),
        )
        for report, (table, number, label, value) in rows.items()
    ]
    return reduce(DataFrame.unionByName, lines)
