-- Document frequency and floored base-10 IDF of every kept search term over the
-- unnested news corpus (null elements count in N, never match).
WITH resp AS (
    SELECT response_id, fetched_at, articles, coalesce(len(articles), 0) AS n
    FROM news_responses
),
offs AS (
    SELECT *, coalesce(sum(n) OVER (ORDER BY fetched_at, response_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
    FROM resp
),
corpus AS (
    SELECT start + g - 1 AS article_id, articles[g] AS a
    FROM offs, LATERAL (SELECT unnest(generate_series(1, n)) AS g)
),
bodies AS (
    SELECT article_id,
           CASE WHEN a IS NOT NULL THEN regexp_replace(lower(concat_ws(' ',
                coalesce(a.content, 'null'), coalesce(a.description, 'null'), coalesce(a.title, 'null'))),
                '[^A-Za-z]+', ' ', 'g') END AS body
    FROM corpus
),
terms AS (
    SELECT min(term_id) AS term_id, lower(term) AS q
    FROM search_terms
    WHERE NOT regexp_full_match(term, '\s*')
    GROUP BY lower(term)
),
n AS (SELECT count(*) AS n FROM bodies),
dfs AS (
    SELECT t.term_id, t.q, count(b.article_id) AS df
    FROM terms t LEFT JOIN bodies b ON b.body IS NOT NULL AND contains(b.body, t.q)
    GROUP BY t.term_id, t.q
)
SELECT term_id,
       CAST(n AS BIGINT) AS totalDocuments,
       q AS searchQuery,
       CAST(df AS BIGINT) AS documentFrequency,
       CASE WHEN df > 0 THEN CAST(n // df AS DOUBLE) END AS frequencyPerTotalDocuments,
       CASE WHEN df > 0 THEN floor(100 * log10(CAST(n // df AS DOUBLE))) / 100 END AS inverseDocumentFrequency
FROM dfs, n
