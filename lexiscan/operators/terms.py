"""Corpus term statistics: document frequency, IDF, matches, TF-IDF, top articles.

The corpus is every element of every ``articles`` array; an article's id is its
0-based place when responses are ordered by ``fetched_at`` then
``response_id`` and elements by position.  The ids come from a running sum of
array sizes over the (narrow) responses, computed bucket by bucket, so no task
ever sees the whole corpus.  Array sizes are read off one small nested field.

Terms match bodies by substring.  A short term list is tested whole against each
body (a broadcast nested loop join).  For a long list that would cost terms times
text, so each term is filed under its rarest group of four letters, and only the
terms filed under a group that a body has are tested against it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexiscan.functions.scoring import floored_idf, integer_ratio
from lexiscan.functions.text import article_body, is_blank, occurrences, word_count
from lexiscan.sources.sinks import checkpoint
from lexiscan.operators.ordering import row_number_gapless, running_offset

ARTICLE_FIELDS = ["title", "description", "content"]


# ---------------------------------------------------------------------------
# Corpus
# ---------------------------------------------------------------------------


def article_count(articles: str = "articles") -> Column:
    """Elements of an articles array, 0 for null; scans only the ``published_at`` field."""
    dates = F.col(f"{articles}.published_at")
    return F.when(dates.isNotNull(), F.size(dates)).otherwise(0)


def response_offsets(responses: DataFrame, **bucket_kwargs) -> DataFrame:
    """``response_id, _start``: the id of each response's first article.

    A running sum of array sizes in ``(fetched_at, response_id)`` order, over
    a narrow projection: only ids, times and sizes are shuffled, never the
    article text.
    """
    sized = responses.select("response_id", "fetched_at", article_count().alias("_n"))
    return running_offset(
        sized,
        order_by=["fetched_at", "response_id"],
        weight=F.col("_n"),
        out="_start",
        **bucket_kwargs,
    ).select("response_id", "_start")


def with_article_ids(rows: DataFrame, responses: DataFrame, **bucket_kwargs) -> DataFrame:
    """Add ``article_id`` (0-based corpus place) to rows carrying ``response_id, position``.

    Joins the narrow per-response offsets, so numbering a few matched rows
    never moves the corpus text.
    """
    offsets = response_offsets(responses, **bucket_kwargs)
    return rows.join(offsets, "response_id").withColumn(
        "article_id", (F.col("_start") + F.col("position")).cast("bigint")
    ).drop("_start")


def article_corpus(responses: DataFrame, fields: list[str] | None = None, **bucket_kwargs) -> DataFrame:
    """Unnest responses into ``article_id, response_id, position, is_null`` plus ``fields``.

    Null arrays add nothing; null elements are kept (``is_null`` true, fields
    null) because they count towards the corpus size.
    """
    fields = ARTICLE_FIELDS if fields is None else fields
    rows = with_article_ids(unnumbered_corpus(responses, fields, keys=True), responses, **bucket_kwargs)
    return rows.select("article_id", "response_id", "position", "is_null", *fields)


def _field(name: str) -> Column:
    if name == "source_name":
        return F.col("a.source.name").alias("source_name")
    return F.col(f"a.{name}").alias(name)


def unnumbered_corpus(responses: DataFrame, fields: list[str] | None = None, keys: bool = False) -> DataFrame:
    """The corpus without article ids: ``is_null`` plus ``fields``, one row per
    element of every articles array; ``keys=True`` adds ``response_id`` and the
    0-based ``position`` so ids can be attached later."""
    fields = ARTICLE_FIELDS if fields is None else fields
    if keys:
        exploded = responses.select("response_id", F.posexplode("articles").alias("position", "a")).select(
            "response_id", F.col("position").cast("int").alias("position"), "a"
        )
        lead = ["response_id", "position"]
    else:
        exploded = responses.select(F.explode("articles").alias("a"))
        lead = []
    return exploded.select(*lead, F.col("a").isNull().alias("is_null"), *[_field(f) for f in fields])


def corpus_size(corpus: DataFrame) -> DataFrame:
    """One row, ``N``: articles in the corpus, null elements included."""
    return corpus.agg(F.count(F.lit(1)).cast("bigint").alias("N"))


def responses_corpus_size(responses: DataFrame) -> DataFrame:
    """One row, ``N``: the corpus size read off the array sizes, without unnesting."""
    return responses.agg(F.coalesce(F.sum(article_count()), F.lit(0)).cast("bigint").alias("N"))


def with_body(articles: DataFrame) -> DataFrame:
    """Add ``body`` (see :func:`lexiscan.functions.text.article_body`) for non-null articles."""
    body = article_body("content", "description", "title")
    if "is_null" in articles.columns:
        body = F.when(~F.col("is_null"), body)
    return articles.withColumn("body", body)


def distinct_articles(responses: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One article per distinct non-null ``url`` among non-null elements of successful responses.

    The version kept is the element from the latest ``fetched_at``, ties to the
    larger ``response_id`` then the smaller position (the catalog's rule).  A
    ``max_by`` aggregation pre-aggregates per map task, so a url repeated by
    thousands of responses never piles up in one task.
    """
    fields = ARTICLE_FIELDS + ["source_name", "published_at"] if fields is None else fields
    elems = responses.where("status = 'ok'").select(
        "response_id", "fetched_at", F.posexplode("articles").alias("position", "a")
    ).where(F.col("a").isNotNull() & F.col("a.url").isNotNull())
    version = F.struct(
        F.col("fetched_at"), F.col("response_id"), (-F.col("position")).alias("neg_pos")
    )
    return elems.groupBy(F.col("a.url").alias("url")).agg(
        F.max_by(F.struct(*[_field(f) for f in fields]), version).alias("v"),
        F.count(F.lit(1)).cast("bigint").alias("times_seen"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    ).select("url", *[F.col(f"v.{f}").alias(f) for f in fields], "times_seen", "first_fetched_at", "last_fetched_at")


# ---------------------------------------------------------------------------
# Terms
# ---------------------------------------------------------------------------


def kept_terms(search_terms: DataFrame) -> DataFrame:
    """Terms used by the statistics: ``term_id, searchQuery``.

    The term is lower-cased but not trimmed; blank terms are dropped, and a
    term repeated after lower-casing is kept once at its smallest ``term_id``.
    """
    return (
        search_terms.where(~is_blank("term"))
        .select("term_id", F.lower("term").alias("searchQuery"))
        .groupBy("searchQuery")
        .agg(F.min("term_id").alias("term_id"))
        .select("term_id", "searchQuery")
    )


def focus_term(like: DataFrame, term: str) -> DataFrame:
    """A one-row term table for a single focus term (blank terms give no row), in ``like``'s session."""
    spark = like.sparkSession
    rows = [] if not term.strip() else [(1, term.lower())]
    return spark.createDataFrame(rows, "term_id bigint, searchQuery string")


# Terms broadcast at once; a longer list is matched slice by slice.
TERM_SLICE = 100_000


def _term_slices(terms: DataFrame) -> list[DataFrame]:
    """``terms`` cut into tables of about ``TERM_SLICE`` rows at most, each small enough to broadcast."""
    slices = -(-terms.count() // TERM_SLICE)
    if slices <= 1:
        return [terms]
    return [terms.where(F.pmod(F.xxhash64("term_id"), F.lit(slices)) == i) for i in range(slices)]


#: Terms from which on a list counts as long.
LONG_LIST = 200
#: Letters in a group under which terms of a long list are filed.
GROUP_LETTERS = 4


def letter_groups(text: str) -> Column:
    """Distinct runs of ``GROUP_LETTERS`` characters of a text, overlapping ones included."""
    overlapping = F.lit(f"(?=(.{{{GROUP_LETTERS}}}))")
    return F.array_distinct(F.regexp_extract_all(text, overlapping, F.lit(1)))


def _filed_terms(bodies: DataFrame, terms: DataFrame) -> DataFrame:
    """``terms`` with their rarest ``group`` in ``bodies``; terms with a group that no body has are left out.

    Bodies hold only ``a-z`` and single spaces, so there are at most 27 to the fourth groups to broadcast.
    """
    matchable = terms.where(F.col("searchQuery").rlike("^[a-z ]+$"))
    groups = matchable.select("*", F.explode(letter_groups("searchQuery")).alias("group"))
    wanted = F.broadcast(groups.select("group").distinct())
    found = bodies.select(F.explode(letter_groups("body")).alias("group")).join(wanted, "group")
    articles = found.groupBy("group").agg(F.count(F.lit(1)).alias("_articles"))
    rarest = F.min_by("group", F.struct(F.coalesce("_articles", F.lit(0)), "group")).alias("group")
    known = F.min(F.coalesce("_articles", F.lit(0))) > 0
    filed = groups.join(articles, "group", "left").groupBy(*terms.columns).agg(rarest, known.alias("_known"))
    return filed.where("_known").drop("_known")


def term_match(bodies: DataFrame, terms: DataFrame) -> DataFrame:
    """Pairs of (term, article) whose body contains the term as a substring.

    The terms are counted and broadcast in slices of bounded size, so each body
    is scanned once per slice and the corpus is never shuffled or broadcast
    for the match.
    """
    bodies, contains = bodies.where(F.col("body").isNotNull()), F.col("body").contains(F.col("searchQuery"))
    if terms.count() <= LONG_LIST:
        return bodies.join(F.broadcast(terms), contains)
    short = F.length("searchQuery") < GROUP_LETTERS
    tested = [bodies.join(F.broadcast(part), contains) for part in _term_slices(terms.where(short))]
    grouped = bodies.withColumn("group", F.explode(letter_groups("body")))
    for part in _term_slices(checkpoint(_filed_terms(bodies, terms.where(~short)))):
        tested.append(grouped.join(F.broadcast(part), (grouped["group"] == part["group"]) & contains).drop("group"))
    return reduce(DataFrame.unionByName, tested)


def with_each_term(df: DataFrame, terms: DataFrame) -> DataFrame:
    """Repeat each row of ``df`` once per kept term, adding ``term_id``.

    The term ids are gathered into one row per slice of bounded size, attached
    to every row and exploded, so a grid of groups and terms never joins two
    tables that grow with the data.
    """

    def repeated(part: DataFrame) -> DataFrame:
        ids = part.agg(F.array_sort(F.collect_list("term_id")).alias("_term_ids"))
        return df.crossJoin(F.broadcast(ids)).select(*df.columns, F.explode("_term_ids").alias("term_id"))

    return reduce(DataFrame.unionByName, map(repeated, _term_slices(terms)))


def document_frequency(matches: DataFrame, terms: DataFrame) -> DataFrame:
    """``term_id, searchQuery, df`` for every kept term, 0 for a term without match."""
    counts = matches.groupBy("term_id").agg(F.count(F.lit(1)).cast("bigint").alias("df"))
    return terms.join(counts, "term_id", "left").select(
        "term_id", "searchQuery", F.coalesce("df", F.lit(0)).cast("bigint").alias("df")
    )


def idf_table(dfs: DataFrame, n: DataFrame) -> DataFrame:
    """Add ``N``, ``ratio`` (N integer-divided by df, as double) and ``idf`` to a df table."""
    return (
        dfs.crossJoin(n)
        .withColumn("ratio", integer_ratio("N", "df"))
        .withColumn("idf", floored_idf("ratio"))
    )


def _materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the session's checkpoint folder and read it from there.

    Used for narrow intermediates that a plan reads twice: the expensive plan
    behind them runs once, and a lost executor does not bring it back.
    """
    return checkpoint(df)


def _matches_with_counts(matches: DataFrame) -> DataFrame:
    return matches.withColumn("f", occurrences("body", "searchQuery")).withColumn("m", word_count("body"))


def numbered_matches(responses: DataFrame, terms: DataFrame, keys: bool = False, **bucket_kwargs) -> DataFrame:
    """``term_id, article_id, f, m`` for every (term, article) match.

    The corpus is unnested and matched in place; only the narrow match rows
    are joined to the per-response offsets to receive their article ids.
    ``keys=True`` keeps ``response_id`` and ``position``, by which :func:`with_texts` finds an article again.
    """
    corpus = with_body(unnumbered_corpus(responses, keys=True))
    matched = _matches_with_counts(term_match(corpus, terms)).select("term_id", "response_id", "position", "f", "m")
    place = ["response_id", "position"] if keys else []
    return with_article_ids(matched, responses, **bucket_kwargs).select("term_id", "article_id", *place, "f", "m")


def with_texts(winners: DataFrame, responses: DataFrame, fields: list[str]) -> DataFrame:
    """Fetch the original ``fields`` of a few chosen articles, given by ``response_id`` and ``position``."""
    pages = responses.select("response_id", "articles")
    found = pages.join(winners, "response_id").withColumn("_article", F.get("articles", F.col("position")))
    return found.select(*winners.columns, *(F.col(f"_article.{f}").alias(f) for f in fields))


# ---------------------------------------------------------------------------
# Reports and derived statistics
# ---------------------------------------------------------------------------


def idf_report(responses: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Per kept term: ``term_id, totalDocuments, searchQuery, documentFrequency,
    frequencyPerTotalDocuments, inverseDocumentFrequency``."""
    corpus = with_body(unnumbered_corpus(responses))
    terms = kept_terms(search_terms)
    dfs = document_frequency(term_match(corpus, terms), terms)
    return idf_from_df(dfs, responses_corpus_size(responses))


def idf_from_df(dfs: DataFrame, n: DataFrame) -> DataFrame:
    return idf_table(dfs, n).select(
        "term_id",
        F.col("N").alias("totalDocuments"),
        "searchQuery",
        F.col("df").alias("documentFrequency"),
        F.col("ratio").alias("frequencyPerTotalDocuments"),
        F.col("idf").alias("inverseDocumentFrequency"),
    )


def term_matches(responses: DataFrame, terms: DataFrame, **bucket_kwargs) -> DataFrame:
    """Per kept term and matching article: ``term_id, article_id, articleNumber, f, m``.

    ``articleNumber`` runs 1 to df per term in ``article_id`` order; ``f`` counts
    non-overlapping occurrences left to right; ``m`` counts words (a leading
    empty piece included).
    """
    matched = numbered_matches(responses, terms, **bucket_kwargs)
    return row_number_gapless(
        matched,
        order_by=["article_id"],
        partition_by=["term_id"],
        out="articleNumber",
        **bucket_kwargs,
    ).select("term_id", "article_id", "articleNumber", "f", "m")


def frequency_report(responses: DataFrame, term: str, **bucket_kwargs) -> DataFrame:
    """For one focus term: ``article_id, articleNumber, frequency, totalWordsInArticle``."""
    m = term_matches(responses, focus_term(responses, term), **bucket_kwargs)
    return m.select(
        "article_id",
        "articleNumber",
        F.col("f").cast("double").alias("frequency"),
        F.col("m").cast("double").alias("totalWordsInArticle"),
    )


def top_article_report(responses: DataFrame, term: str) -> DataFrame:
    """The article densest in the focus term (highest f/m, ties to the smaller
    ``article_id``), with its original content, description and title.

    Zero rows when nothing matches.  The winner is found on ids and counts with a
    partially aggregated ``max_by``; only its own text is fetched.
    """
    # Read twice (winner, then its ordinal): checkpointed so the substring join runs once.
    matched = _materialize(numbered_matches(responses, focus_term(responses, term), keys=True))
    best = densest(matched)
    # articleNumber of the winner = matches at or before it in corpus order.
    ordinal = matched.join(best.select(F.col("article_id").alias("_win")), F.col("article_id") <= F.col("_win")).agg(
        F.count(F.lit(1)).cast("bigint").alias("articleNumber")
    )
    fields = ["content", "description", "title"]
    return with_texts(best.crossJoin(ordinal), responses, fields).select("article_id", "articleNumber", "rel", *fields)


def densest(matches: DataFrame) -> DataFrame:
    """Per term, the match with the highest f/m (ties to the smaller ``article_id``), with its place in the corpus."""
    rel = (F.col("f") / F.col("m")).cast("double")
    return best_match(matches.withColumn("rel", rel), "rel")


def best_match(matches: DataFrame, by: str) -> DataFrame:
    """Per term, the match with the highest ``by`` (ties to the smaller ``article_id``): one narrow row per term."""
    chosen = F.struct("article_id", by, "response_id", "position")
    best = F.max_by(chosen, F.struct(F.col(by), (-F.col("article_id")).alias("neg_id")))
    return matches.groupBy("term_id").agg(best.alias("w")).select("term_id", "w.*")


def tf_idf(responses: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Per kept term and matching article: ``tf = f / m``, the report's ``idf`` and their product."""
    terms = kept_terms(search_terms)
    # Read twice (per-pair tf, per-term df): checkpointed so the substring join runs once.
    matched = _materialize(numbered_matches(responses, terms))
    idf = idf_table(document_frequency(matched, terms), responses_corpus_size(responses)).select("term_id", "idf")
    return (
        matched.join(idf, "term_id")
        .where(F.col("idf").isNotNull())
        .select(
            "term_id",
            "article_id",
            (F.col("f") / F.col("m")).cast("double").alias("tf"),
            "idf",
        )
        .withColumn("tf_idf", (F.col("tf") * F.col("idf")).cast("double"))
    )


def tf_idf_top_term_per_article(responses: DataFrame, search_terms: DataFrame) -> DataFrame:
    """For each article with a matching term, the term with the highest TF-IDF (ties to smaller id)."""
    t = tf_idf(responses, search_terms)
    return t.groupBy("article_id").agg(
        F.max_by(
            F.struct("term_id", "tf_idf"), F.struct(F.col("tf_idf"), (-F.col("term_id")).alias("neg"))
        ).alias("w")
    ).select("article_id", "w.term_id", "w.tf_idf")


def top_article_by_count(responses: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Per kept term, the article with the most occurrences (ties to the smaller id)."""
    best = best_match(numbered_matches(responses, kept_terms(search_terms), keys=True), "f")
    fields = ["title", "description", "content"]
    return with_texts(best, responses, fields).select("term_id", "article_id", "f", *fields)


def top_articles_per_term(responses: DataFrame, search_terms: DataFrame, k: int = 10) -> DataFrame:
    """Per kept term, the ``k`` densest articles by f/m (ties to smaller id) with their title.

    The rank filter lets Spark insert a per-partition group limit before the
    shuffle, so a term matching most of the corpus sends only ``k`` rows per
    map task.
    """
    matched = numbered_matches(responses, kept_terms(search_terms), keys=True).withColumn(
        "rel", (F.col("f") / F.col("m")).cast("double")
    )
    w = Window.partitionBy("term_id").orderBy(F.col("rel").desc(), F.col("article_id").asc())
    best = matched.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return with_texts(best, responses, ["title"]).select("term_id", F.col("rank").cast("int"), "article_id", "rel", "title")


def search_terms_validation(search_terms: DataFrame) -> DataFrame:
    """Per search-term row: the lower-cased form and whether the statistics use it.

    Status, first that applies: ``blank`` (empty or white space only),
    ``repeat`` (same lower-cased form as a non-blank term with a smaller id),
    ``unmatchable`` (holds a character other than ``a-z`` and space, or two
    spaces in a row, which no article body contains), else ``ok``.
    """
    normalized = F.lower("term")
    blank = is_blank("term")
    first_id = F.min(F.when(~blank, F.col("term_id"))).over(Window.partitionBy(normalized))
    status = (
        F.when(blank, F.lit("blank"))
        .when(F.col("term_id") > first_id, F.lit("repeat"))
        .when(normalized.rlike("[^a-z ]") | normalized.contains("  "), F.lit("unmatchable"))
        .otherwise(F.lit("ok"))
    )
    return search_terms.select("term_id", "term", normalized.alias("normalized"), status.alias("status"))
