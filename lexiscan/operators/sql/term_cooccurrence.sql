-- Pairs of kept terms occurring in the same distinct article.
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
h AS (SELECT c.url, t.term_id FROM dcorp c JOIN terms t ON contains(c.body, t.q))
SELECT x.term_id AS term_a, y.term_id AS term_b, CAST(count(*) AS BIGINT) AS both
FROM h x JOIN h y ON x.url = y.url AND x.term_id < y.term_id GROUP BY 1, 2
