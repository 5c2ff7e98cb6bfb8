-- The IDF report over one article per distinct url.
WITH elems AS (
    SELECT r.response_id, r.fetched_at, r.query, r.status, CAST(g - 1 AS INTEGER) AS position, r.articles[g] AS a
    FROM news_responses r, LATERAL (SELECT unnest(generate_series(1, coalesce(len(r.articles), 0))) AS g)
),
dcorp AS (
    SELECT a.url AS url, a.title AS title, a.description AS description, a.content AS content,
           a.source.name AS source_name, a.published_at AS published_at, regexp_replace(lower(concat_ws(' ', coalesce(a.content, 'null'), coalesce(a.description, 'null'), coalesce(a.title, 'null'))), '[^A-Za-z]+', ' ', 'g') AS body
    FROM elems
    WHERE a IS NOT NULL AND a.url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY a.url ORDER BY fetched_at DESC, response_id DESC, position ASC) = 1
), terms AS (
    SELECT min(term_id) AS term_id, lower(term) AS q
    FROM search_terms
    WHERE NOT regexp_full_match(term, '\s*')
    GROUP BY lower(term)
),
n AS (SELECT count(*) AS n FROM dcorp),
d AS (SELECT t.term_id, t.q, count(c.url) AS df FROM terms t LEFT JOIN dcorp c ON contains(c.body, t.q) GROUP BY 1, 2)
SELECT term_id, CAST(n AS BIGINT) AS totalDocuments, q AS searchQuery, CAST(df AS BIGINT) AS documentFrequency,
       CASE WHEN df > 0 THEN CAST(n // df AS DOUBLE) END AS frequencyPerTotalDocuments,
       CASE WHEN df > 0 THEN floor(100 * log10(CAST(n // df AS DOUBLE))) / 100 END AS inverseDocumentFrequency
FROM d, n
