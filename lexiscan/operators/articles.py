"""News-response jobs: the article table, quarantines, response checks and the
statistics over the distinct-article corpus.

Responses hold a page of articles each, so per-response checks work on the
array in place (bounded by the page size); everything that spans responses
(distinct urls, per-source and per-day counts) is a keyed aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscan.functions.scoring import floored_idf, integer_ratio, utc_date
from lexiscan.operators.sentiment import polarity_counts, score_posts
from lexiscan.operators.terms import (
    ARTICLE_FIELDS,
    article_count,
    corpus_size,
    distinct_articles,
    document_frequency,
    idf_from_df,
    kept_terms,
    responses_corpus_size,
    term_match,
    unnumbered_corpus,
    with_body,
    with_each_term,
)
from lexiscan.functions.text import clean_letters, item_counts, post_tokens
from lexiscan.operators.posts import distinct_posts
from lexiscan.sources.sinks import checkpoint

ARTICLE_COLUMNS = [
    "response_id",
    "position",
    "fetched_at",
    "query",
    "source_name",
    "author",
    "title",
    "description",
    "url",
    "published_at",
    "content",
]

# ISO-8601 instants with a 'Z' or +hh:mm / -hh:mm offset and an optional fraction.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"


def usable(responses: DataFrame) -> Column:
    return (F.col("status") == "ok") & F.col("articles").isNotNull()


def article_table(responses: DataFrame) -> DataFrame:
    """One row per non-null article element of an ok response, fields unchanged."""
    elems = responses.where(usable(responses)).select(
        "response_id", "fetched_at", "query", F.posexplode("articles").alias("position", "a")
    )
    return elems.where(F.col("a").isNotNull()).select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        "fetched_at",
        "query",
        F.col("a.source.name").alias("source_name"),
        F.col("a.author").alias("author"),
        F.col("a.title").alias("title"),
        F.col("a.description").alias("description"),
        F.col("a.url").alias("url"),
        F.col("a.published_at").alias("published_at"),
        F.col("a.content").alias("content"),
    )


def response_quarantine(responses: DataFrame) -> DataFrame:
    """Responses that are not ok or carry no article array: ``response_id, status``."""
    return responses.where(~F.coalesce(usable(responses), F.lit(False))).select("response_id", "status")


def published_day(published_at: str | Column) -> Column:
    """UTC date of an ISO-8601 instant with a ``Z`` or ``±hh:mm`` offset; null otherwise."""
    p = F.col(published_at) if isinstance(published_at, str) else published_at
    ts = F.try_to_timestamp(p, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"))
    return F.when(p.rlike(ISO_INSTANT), utc_date(ts))


def article_quarantine(responses: DataFrame) -> DataFrame:
    """Elements of ok responses unfit for analysis: ``response_id, position, reason``."""
    elems = responses.where(usable(responses)).select(
        "response_id", F.posexplode("articles").alias("position", "a")
    )
    a = F.col("a")
    reasons = F.when(a.isNull(), F.array(F.lit("null_element"))).otherwise(
        F.array_compact(
            F.array(
                F.when(F.coalesce(F.col("a.url"), F.lit("")) == "", F.lit("no_url")),
                F.when(F.coalesce(F.col("a.content"), F.lit("")) == "", F.lit("no_content")),
                F.when(published_day(F.col("a.published_at")).isNull(), F.lit("bad_published_at")),
            )
        )
    )
    return elems.select(
        "response_id", F.col("position").cast("int").alias("position"), F.explode(reasons).alias("reason")
    )


def response_validation(responses: DataFrame) -> DataFrame:
    """Per response: usable flag, array length, null elements, repeated urls, reported gap."""
    urls = F.filter(F.transform("articles", lambda a: a["url"]), lambda u: u.isNotNull())
    n = F.size("articles")
    return responses.select(
        "response_id",
        F.coalesce(usable(responses), F.lit(False)).alias("usable"),
        F.when(F.col("articles").isNotNull(), n).cast("int").alias("articles"),
        F.when(
            F.col("articles").isNotNull(), F.size(F.filter("articles", lambda a: a.isNull()))
        ).cast("int").alias("null_elements"),
        F.when(F.col("articles").isNotNull(), F.size(urls) - F.size(F.array_distinct(urls)))
        .cast("int")
        .alias("repeated_urls"),
        (F.col("total_results") - F.when(F.col("articles").isNotNull(), n)).cast("bigint").alias("reported_gap"),
    )


def news_query_coverage(responses: DataFrame) -> DataFrame:
    """Per query: responses, ok responses, non-null elements and distinct non-null urls."""
    per_response = responses.select(
        "query",
        "response_id",
        (F.col("status") == "ok").alias("ok"),
        F.coalesce(F.size(F.filter("articles", lambda a: a.isNotNull())), F.lit(0)).alias("elements"),
    )
    counts = per_response.groupBy("query").agg(
        F.count(F.lit(1)).cast("bigint").alias("responses"),
        F.count_if(F.coalesce(F.col("ok"), F.lit(False))).cast("bigint").alias("ok_responses"),
        F.sum("elements").cast("bigint").alias("elements"),
    )
    urls = (
        responses.select("query", F.explode("articles").alias("a"))
        .where(F.col("a.url").isNotNull())
        .select("query", F.col("a.url").alias("url"))
        .distinct()
        .groupBy("query")
        .agg(F.count(F.lit(1)).cast("bigint").alias("distinct_urls"))
    )
    return counts.join(urls, "query", "left").select(
        "query", "responses", "ok_responses", "elements", F.coalesce("distinct_urls", F.lit(0)).cast("bigint").alias("distinct_urls")
    )


def article_revision_history(responses: DataFrame) -> DataFrame:
    """Per url: times returned, distinct (title, content) versions, first and last fetch."""
    elems = responses.select("fetched_at", F.explode("articles").alias("a")).where(
        F.col("a").isNotNull() & F.col("a.url").isNotNull()
    )
    per_version = elems.groupBy(
        F.col("a.url").alias("url"), F.col("a.title").alias("title"), F.col("a.content").alias("content")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return per_version.groupBy("url").agg(
        F.sum("n").cast("bigint").alias("elements"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )


# ---------------------------------------------------------------------------
# Statistics over the distinct-article corpus
# ---------------------------------------------------------------------------


def distinct_bodies(responses: DataFrame, fields: list[str] | None = None) -> DataFrame:
    extra = list(fields or [])
    arts = distinct_articles(responses, ["title", "description", "content"] + extra)
    return with_body(arts)


def idf_report_dedup(responses: DataFrame, search_terms: DataFrame) -> DataFrame:
    """The IDF report over one article per distinct url (the catalog's version)."""
    bodies = distinct_bodies(responses)
    terms = kept_terms(search_terms)
    dfs = document_frequency(term_match(bodies, terms), terms)
    return idf_from_df(dfs, corpus_size(bodies))


def term_daily_df(responses: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Per kept term and publication day: distinct articles that day and those containing the term."""
    bodies = distinct_bodies(responses, ["published_at"]).withColumn("day", published_day("published_at")).where(
        F.col("day").isNotNull()
    )
    terms = kept_terms(search_terms)
    per_day = bodies.groupBy("day").agg(F.count(F.lit(1)).cast("bigint").alias("articles"))
    hits = term_match(bodies, terms).groupBy("term_id", "day").agg(F.count(F.lit(1)).cast("bigint").alias("df"))
    return (
        with_each_term(per_day, terms)
        .join(hits, ["term_id", "day"], "left")
        .select("term_id", "day", "articles", F.coalesce("df", F.lit(0)).cast("bigint").alias("df"))
    )


def term_df_by_source(responses: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Per kept term and source name: articles, those containing the term and their share."""
    bodies = distinct_bodies(responses, ["source_name"])
    terms = kept_terms(search_terms)
    per_source = bodies.groupBy("source_name").agg(F.count(F.lit(1)).cast("bigint").alias("articles"))
    hits = (
        term_match(bodies, terms)
        .groupBy("term_id", "source_name")
        .agg(F.count(F.lit(1)).cast("bigint").alias("df"))
        .select(F.col("term_id").alias("_tid"), F.col("source_name").alias("_src"), "df")
    )
    grid = with_each_term(per_source, terms)
    on = grid["source_name"].eqNullSafe(hits["_src"]) & (grid["term_id"] == hits["_tid"])
    df = F.coalesce(F.col("df"), F.lit(0)).cast("bigint")
    return grid.join(hits, on, "left").select(
        "term_id",
        "source_name",
        "articles",
        df.alias("df"),
        (df / F.col("articles")).cast("double").alias("share"),
    )


def term_cooccurrence(responses: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Pairs of kept terms (smaller id first) that occur together, with the article count.

    Each article's matching terms are collected (at most the number of kept
    terms), and pairs are formed within that bounded list.
    """
    bodies = distinct_bodies(responses)
    terms = kept_terms(search_terms)
    per_article = term_match(bodies, terms).groupBy("url").agg(F.array_sort(F.collect_list("term_id")).alias("ids"))
    pairs = per_article.select(F.explode(F.col("ids")).alias("term_a"), "ids").select(
        "term_a", F.explode(F.filter("ids", lambda t: t > F.col("term_a"))).alias("term_b")
    )
    return pairs.groupBy("term_a", "term_b").agg(F.count(F.lit(1)).cast("bigint").alias("both"))


def corpus_vocabulary_idf(responses: DataFrame) -> DataFrame:
    """Document frequency and the report's IDF of every word of the article corpus.

    Each article contributes its distinct words once; no article ids are
    needed, so the corpus is unnested without numbering.
    """
    corpus = with_body(unnumbered_corpus(responses))
    words = corpus.where(F.col("body").isNotNull()).select(
        F.explode(F.array_distinct(F.array_remove(F.split("body", " "), ""))).alias("word")
    )
    dfs = words.groupBy("word").agg(F.count(F.lit(1)).cast("bigint").alias("df"))
    return dfs.crossJoin(responses_corpus_size(responses)).select(
        "word", "df", integer_ratio("N", "df").alias("ratio"), floored_idf(integer_ratio("N", "df")).alias("idf")
    )


def idf_by_query(responses: DataFrame, search_terms: DataFrame) -> DataFrame:
    """The IDF report computed within the articles of each search query.

    The query is a response column, so it is carried onto each unnested
    element directly; per-query corpus sizes come from the array sizes.
    """
    corpus = with_body(
        responses.select("query", F.explode("articles").alias("a")).select(
            "query", F.col("a").isNull().alias("is_null"), *[F.col(f"a.{f}").alias(f) for f in ARTICLE_FIELDS]
        )
    )
    terms = kept_terms(search_terms)
    n = responses.groupBy("query").agg(F.sum(article_count()).cast("bigint").alias("N"))
    hits = term_match(corpus, terms).groupBy("query", "term_id").agg(F.count(F.lit(1)).cast("bigint").alias("df"))
    return (
        with_each_term(n, terms)
        .join(hits, ["query", "term_id"], "left")
        .select("query", "term_id", F.col("N").alias("totalDocuments"), F.coalesce("df", F.lit(0)).cast("bigint").alias("documentFrequency"))
        .withColumn("ratio", integer_ratio("totalDocuments", "documentFrequency"))
        .withColumn("idf", floored_idf("ratio"))
    )


def article_sentiment(responses: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Post sentiment rules applied to distinct articles, counted per source name."""
    arts = distinct_articles(responses, ["title", "description", "content", "source_name"])
    text = F.concat_ws(" ", "title", "description", "content")
    posts = arts.select("url", "source_name", post_tokens(text).alias("tokens"))
    scored = score_posts(posts, lexicon, key="url", words=False)
    counts = polarity_counts(scored, ["source_name"])
    return counts.select(
        "source_name", F.col("posts").alias("articles"), "positive", "negative", "neutral", "unscored"
    )


def term_sentiment(responses: DataFrame, search_terms: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per kept search term: distinct articles containing it and their polarity counts.

    Articles are the distinct corpus (one version per url), scored with the
    post rules on title, description and content; term matching is the
    substring rule of the IDF report.
    """
    arts = distinct_bodies(responses)
    text = F.concat_ws(" ", "title", "description", "content")
    scored = score_posts(arts.select("url", post_tokens(text).alias("tokens")), lexicon, key="url", words=False)
    hits = term_match(arts.select("url", "body"), kept_terms(search_terms)).select("term_id", "url")
    return polarity_counts(hits.join(scored, "url"), ["term_id"]).select(
        "term_id", F.col("posts").alias("articles"), "positive", "negative", "neutral", "unscored"
    )


def hashtag_news_coverage(tweets: DataFrame, responses: DataFrame) -> DataFrame:
    """Per lower-cased hashtag of the posts: distinct posts carrying it, and distinct articles that mention it.

    An article mentions a tag when its body contains the tag as a substring, as with search terms.
    The tags are a term list that grows with the posts.
    """
    tags = distinct_posts(tweets, ["tweet_id", "hashtags"]).select(
        F.explode(F.array_distinct(F.transform("hashtags", F.lower))).alias("hashtag")
    )
    posts = checkpoint(tags.where("hashtag <> ''").groupBy("hashtag").agg(F.count(F.lit(1)).alias("posts")))
    terms = posts.select(F.xxhash64("hashtag").alias("term_id"), F.col("hashtag").alias("searchQuery"))
    articles = term_match(distinct_bodies(responses).select("body"), terms).groupBy("searchQuery").agg(F.count(F.lit(1)).alias("articles"))
    return posts.join(articles, posts["hashtag"] == articles["searchQuery"], "left").select(
        "hashtag", "posts", F.coalesce("articles", F.lit(0)).cast("bigint").alias("articles")
    )


def article_phrases(responses: DataFrame, least_occurrences: int = 5, least_score: float = 10.83) -> DataFrame:
    """Two-word phrases that occur in distinct articles far more often than chance: ``phrase, occurrences, articles, score``.

    Words are runs of ASCII letters of each lower-cased text field by itself.  ``score`` is the
    log-likelihood ratio of the phrase against independent words; 10.83 is the 0.1 % level.
    """
    articles = distinct_articles(responses, ARTICLE_FIELDS)
    words = lambda text: F.array_remove(F.split(clean_letters(F.lower(text)), " "), "")
    neighbours = lambda w: F.filter(
        F.transform(w, lambda a, i: F.struct(a.alias("a"), F.get(w, i + 1).alias("b"))), lambda p: p["b"].isNotNull()
    )
    texts = F.array_compact(F.array(*ARTICLE_FIELDS))
    in_article = F.flatten(F.transform(F.transform(texts, words), neighbours))
    # Counted within the article's row, so that no task groups the pairs of all its articles by url.
    per_article = articles.select(F.inline(item_counts(in_article)).alias("p", "k")).select("p.a", "p.b", "k")
    # Read four times: the pairs, both margins and the total.
    pairs = checkpoint(per_article.groupBy("a", "b").agg(F.sum("k").alias("k"), F.count(F.lit(1)).alias("articles")))
    starts, ends = pairs.groupBy("a").agg(F.sum("k").alias("r")), pairs.groupBy("b").agg(F.sum("k").alias("c"))
    total = pairs.agg(F.sum("k").alias("n"))
    k, r, c, n = (F.col(x).cast("double") for x in "krcn")
    cell = lambda seen, row, column: F.when(seen > 0, seen * F.log(seen * n / (row * column))).otherwise(0.0)
    score = 2 * (cell(k, r, c) + cell(r - k, r, n - c) + cell(c - k, n - r, c) + cell(n - r - c + k, n - r, n - c))
    counted = pairs.where(F.col("k") >= least_occurrences).join(starts, "a").join(ends, "b").crossJoin(total)
    scored = counted.where(k > r * c / n).withColumn("score", score).where(F.col("score") >= least_score)
    return scored.select(F.concat_ws(" ", "a", "b").alias("phrase"), F.col("k").alias("occurrences"), "articles", "score")
