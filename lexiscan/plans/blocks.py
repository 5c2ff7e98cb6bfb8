"""The building blocks of the reports, each run as a job over the tables.

Every report is a composition of these steps; running one alone shows its
intermediate table (cleaned text, tokens, lexicon hits, document
frequencies, match numbers, ...).  Each function takes ``(spark, root)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscan.functions.scoring import polarity as polarity_expr
from lexiscan.functions.text import RT_TAILS, clean_letters, post_tokens, utf16_at_least_two, word_count
from lexiscan.operators import lexicon as lx
from lexiscan.operators import sentiment as st
from lexiscan.operators import terms as tm
from lexiscan.sources import readers as rd
from lexiscan.sources.sinks import work_dir, write_csv_report

DEFAULT_FOCUS_TERM = "Canada"


def _lexicon(spark: SparkSession, root: str) -> DataFrame:
    return lx.lexicon_load(rd.positive_lexicon(spark, root), rd.negative_lexicon(spark, root))


def _kept_terms(spark: SparkSession, root: str) -> DataFrame:
    return tm.kept_terms(rd.search_terms(spark, root))


# Sources and sinks ------------------------------------------------------------


def post_scan(spark: SparkSession, root: str) -> DataFrame:
    """Posts with the declared schema, keeping the post id and its text."""
    return rd.tweets(spark, root).select("tweet_id", "text")


def news_scan(spark: SparkSession, root: str) -> DataFrame:
    """News responses with the declared nested schema: id, fetch time and article array."""
    return rd.news_responses(spark, root).select("response_id", "fetched_at", "articles")


def csv_report_sink(spark: SparkSession, root: str) -> DataFrame:
    """Round trip of the IDF report through the CSV sink: written, then read back."""
    path = work_dir(spark, "csv_report_sink")
    columns = ["term_id", "totalDocuments", "searchQuery", "documentFrequency",
               "frequencyPerTotalDocuments", "inverseDocumentFrequency"]
    write_csv_report(tm.idf_report(rd.news_responses(spark, root), rd.search_terms(spark, root)), path, columns, ["term_id"])
    schema = ("term_id bigint, totalDocuments bigint, searchQuery string, documentFrequency bigint, "
              "frequencyPerTotalDocuments double, inverseDocumentFrequency double")
    return spark.read.schema(schema).option("header", True).csv(path)


# Projections, filters and unnesting -----------------------------------------


def post_filter(spark: SparkSession, root: str) -> DataFrame:
    """Delivered posts whose text is non-null and at least two UTF-16 units long."""
    return post_scan(spark, root).where(utf16_at_least_two("text"))


def article_unnest(spark: SparkSession, root: str) -> DataFrame:
    """Every article element in corpus order, null elements kept, with its 0-based id."""
    return tm.article_corpus(rd.news_responses(spark, root))


def term_select(spark: SparkSession, root: str, term: str = DEFAULT_FOCUS_TERM) -> DataFrame:
    """The numbered matches of one kept term (case ignored); other terms are dropped before the match."""
    chosen = _kept_terms(spark, root).where(F.col("searchQuery") == F.lower(F.lit(term)))
    return tm.term_matches(rd.news_responses(spark, root), chosen)


def csv_flatten(spark: SparkSession, root: str) -> DataFrame:
    """Scored posts rendered as report strings: ``tweet``, ``positiveWords``, ``negativeWords``."""
    scored = st.post_sentiment(rd.tweets(spark, root), _lexicon(spark, root), words=True, keep_tokens=True)
    return st.flatten_scored(scored).select("tweet_id", "tweet", "positiveWords", "negativeWords", "polarity")


# Text preparation ------------------------------------------------------------


def text_clean(spark: SparkSession, root: str) -> DataFrame:
    """Kept posts with every run of non-letters replaced by one space."""
    return post_filter(spark, root).select("tweet_id", clean_letters("text").alias("clean"))


def retweet_strip(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned posts with every capital R or T and the rest of its word removed."""
    return text_clean(spark, root).select("tweet_id", F.regexp_replace("clean", RT_TAILS, " ").alias("stripped"))


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Kept posts with their token arrays (case kept, empties dropped)."""
    return post_filter(spark, root).select("tweet_id", post_tokens("text").alias("tokens"))


def article_text(spark: SparkSession, root: str) -> DataFrame:
    """Searchable body of every non-null article."""
    corpus = tm.with_body(tm.article_corpus(rd.news_responses(spark, root)))
    return corpus.where(~F.col("is_null")).select("article_id", "body")


def word_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Words per article body, a leading empty piece included."""
    return article_text(spark, root).select("article_id", word_count("body").alias("m"))


def term_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """Non-overlapping occurrences of each kept term in each article containing it."""
    return tm.numbered_matches(rd.news_responses(spark, root), _kept_terms(spark, root)).select("term_id", "article_id", "f")


# Joins -------------------------------------------------------------------------


def lexicon_match(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct token of each kept post looked up in both word lists."""
    posts = tokenize(spark, root).dropDuplicates(["tweet_id"])
    words = posts.select("tweet_id", F.explode_outer(F.array_distinct("tokens")).alias("word"))
    return words.join(_lexicon(spark, root), "word", "left").select(
        "tweet_id", "word", F.coalesce("is_pos", F.lit(False)).alias("is_pos"), F.coalesce("is_neg", F.lit(False)).alias("is_neg")
    )


def term_match_job(spark: SparkSession, root: str) -> DataFrame:
    """Every (kept term, article) pair whose body contains the term."""
    return tm.numbered_matches(rd.news_responses(spark, root), _kept_terms(spark, root)).select("term_id", "article_id")


def article_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each kept term's densest article with its original, uncleaned fields."""
    responses = rd.news_responses(spark, root)
    best = tm.densest(tm.numbered_matches(responses, _kept_terms(spark, root), keys=True))
    fields = ["title", "content", "description"]
    return tm.with_texts(best, responses, fields).select("term_id", "article_id", "rel", *fields)


# Aggregations --------------------------------------------------------------------


def corpus_count(spark: SparkSession, root: str) -> DataFrame:
    """One row: delivered posts before filtering, and articles including null ones."""
    posts = rd.tweets(spark, root).agg(F.count(F.lit(1)).cast("bigint").alias("posts"))
    return posts.crossJoin(tm.responses_corpus_size(rd.news_responses(spark, root)).withColumnRenamed("N", "articles"))


def sentiment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct kept post: its distinct tokens, matched words and their counts."""
    scored = st.post_sentiment(rd.tweets(spark, root), _lexicon(spark, root), words=True, keep_tokens=True)
    return scored.where(F.col("polarity").isNotNull()).select(
        "tweet_id",
        F.array_sort("tokens").alias("words"),
        F.col("positive_words").alias("positive"),
        F.col("negative_words").alias("negative"),
        F.col("positive_count").alias("n_pos"),
        F.col("negative_count").alias("n_neg"),
    )


def document_frequency_job(spark: SparkSession, root: str) -> DataFrame:
    """Articles containing each kept term, 0 for a term without match."""
    corpus = tm.with_body(tm.unnumbered_corpus(rd.news_responses(spark, root)))
    terms = _kept_terms(spark, root)
    return tm.document_frequency(tm.term_match(corpus, terms), terms)


# Scoring -----------------------------------------------------------------------


def polarity(spark: SparkSession, root: str) -> DataFrame:
    """Polarity of every distinct post (null when it has no tokens)."""
    scored = st.post_sentiment(rd.tweets(spark, root), _lexicon(spark, root))
    return scored.select("tweet_id", polarity_expr("positive_count", "negative_count").alias("polarity"))


def idf(spark: SparkSession, root: str) -> DataFrame:
    """Per kept term: df, N integer-divided by df and its floored base-10 log."""
    dfs = document_frequency_job(spark, root)
    return tm.idf_table(dfs, tm.responses_corpus_size(rd.news_responses(spark, root))).select(
        "term_id", "df", "ratio", "idf"
    )


def relative_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences over word count for each kept term in each article containing it."""
    m = tm.numbered_matches(rd.news_responses(spark, root), _kept_terms(spark, root))
    return m.select("term_id", "article_id", (F.col("f") / F.col("m")).cast("double").alias("rel"))


# Numbering and top-k ---------------------------------------------------------------


def post_number(spark: SparkSession, root: str) -> DataFrame:
    """The report's post numbers: 1, 2, ... over delivered posts with tokens, by receive order."""
    return st.sentiment_report(rd.tweets(spark, root), _lexicon(spark, root)).select("tweet_id", "tweetNumber")


def match_number(spark: SparkSession, root: str) -> DataFrame:
    """Each kept term's matching articles numbered 1 to df in corpus order."""
    m = tm.term_matches(rd.news_responses(spark, root), _kept_terms(spark, root))
    return m.select("term_id", "article_id", "articleNumber")


def top_match(spark: SparkSession, root: str) -> DataFrame:
    """Per kept term, the matching article with the highest f/m (ties to the earliest)."""
    matches = tm.numbered_matches(rd.news_responses(spark, root), _kept_terms(spark, root), keys=True)
    return tm.densest(matches).select("term_id", "article_id", "rel")
