-- The IDF report within the articles of each search query.
WITH offs AS (
    SELECT response_id, fetched_at, articles,
           coalesce(sum(coalesce(len(articles), 0)) OVER (ORDER BY fetched_at, response_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
    FROM news_responses
),
corpus AS (
    SELECT o.response_id, start + g - 1 AS article_id, articles[g] AS a
    FROM offs o, LATERAL (SELECT unnest(generate_series(1, coalesce(len(articles), 0))) AS g)
), terms AS (
    SELECT min(term_id) AS term_id, lower(term) AS q
    FROM search_terms
    WHERE NOT regexp_full_match(term, '\s*')
    GROUP BY lower(term)
),
c AS (SELECT c.*, r.query FROM corpus c JOIN news_responses r USING (response_id)),
n AS (SELECT query, count(*) AS n FROM c GROUP BY query),
h AS (SELECT c.query, t.term_id, count(*) AS df FROM c JOIN terms t ON c.a IS NOT NULL AND contains(regexp_replace(lower(concat_ws(' ', coalesce(c.a.content, 'null'), coalesce(c.a.description, 'null'), coalesce(c.a.title, 'null'))), '[^A-Za-z]+', ' ', 'g'), t.q) GROUP BY 1, 2)
SELECT n.query, t.term_id, CAST(n.n AS BIGINT) AS totalDocuments, CAST(coalesce(h.df, 0) AS BIGINT) AS documentFrequency,
       CASE WHEN h.df > 0 THEN CAST(n.n // h.df AS DOUBLE) END AS ratio,
       CASE WHEN h.df > 0 THEN floor(100 * log10(CAST(n.n // h.df AS DOUBLE))) / 100 END AS idf
FROM n CROSS JOIN terms t LEFT JOIN h ON h.query = n.query AND h.term_id = t.term_id
