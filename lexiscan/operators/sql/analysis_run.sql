-- Rows written to each of the four reports.
WITH offs AS (
    SELECT response_id, fetched_at, articles,
           coalesce(sum(coalesce(len(articles), 0)) OVER (ORDER BY fetched_at, response_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
    FROM news_responses
),
corpus AS (
    SELECT o.response_id, start + g - 1 AS article_id, articles[g] AS a
    FROM offs o, LATERAL (SELECT unnest(generate_series(1, coalesce(len(articles), 0))) AS g)
),
terms AS (SELECT 1 AS term_id, 'canada' AS q),
bodies AS (SELECT article_id, a, regexp_replace(lower(concat_ws(' ', coalesce(a.content, 'null'), coalesce(a.description, 'null'), coalesce(a.title, 'null'))), '[^A-Za-z]+', ' ', 'g') AS body FROM corpus WHERE a IS NOT NULL),
matches AS (
    SELECT t.term_id, t.q, b.article_id, b.a,
           CAST((length(b.body) - length(replace(b.body, t.q, ''))) // length(t.q) AS BIGINT) AS f,
           CAST(CASE WHEN rtrim(b.body, ' ') = '' THEN 0 ELSE len(string_split(rtrim(b.body, ' '), ' ')) END AS BIGINT) AS m
    FROM terms t JOIN bodies b ON contains(b.body, t.q)
),
n AS (SELECT count(*) AS n FROM corpus),
dfs AS (SELECT t.term_id, count(m.article_id) AS df FROM terms t LEFT JOIN matches m USING (term_id) GROUP BY t.term_id),
idf AS (SELECT term_id, df, CASE WHEN df > 0 THEN floor(100 * log10(CAST(n // df AS DOUBLE))) / 100 END AS idf FROM dfs, n)
SELECT 'sentiment' AS report, CAST((SELECT count(*) FROM tweets WHERE (text IS NOT NULL AND (length(text) >= 2 OR strlen(text) = 4))) AS BIGINT) AS rows
UNION ALL SELECT 'idf', CAST((SELECT count(DISTINCT lower(term)) FROM search_terms WHERE NOT regexp_full_match(term, '\s*')) AS BIGINT)
UNION ALL SELECT 'frequency', CAST((SELECT count(*) FROM matches) AS BIGINT)
UNION ALL SELECT 'article', CAST(least((SELECT count(*) FROM matches), 1) AS BIGINT)
