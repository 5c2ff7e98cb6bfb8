-- Every (kept term, article) pair whose body contains the term, with the
-- ordinal among the term's matches, non-overlapping occurrences and word count.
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
           regexp_replace(lower(concat_ws(' ',
                coalesce(a.content, 'null'), coalesce(a.description, 'null'), coalesce(a.title, 'null'))),
                '[^A-Za-z]+', ' ', 'g') AS body
    FROM corpus WHERE a IS NOT NULL
),
terms AS (
    SELECT min(term_id) AS term_id, lower(term) AS q
    FROM search_terms
    WHERE NOT regexp_full_match(term, '\s*')
    GROUP BY lower(term)
)
SELECT t.term_id, b.article_id,
       CAST(row_number() OVER (PARTITION BY t.term_id ORDER BY b.article_id) AS BIGINT) AS articleNumber,
       CAST((length(b.body) - length(replace(b.body, t.q, ''))) // length(t.q) AS BIGINT) AS f,
       CAST(CASE WHEN rtrim(b.body, ' ') = '' THEN 0 ELSE len(string_split(rtrim(b.body, ' '), ' ')) END AS BIGINT) AS m
FROM terms t JOIN bodies b ON contains(b.body, t.q)
