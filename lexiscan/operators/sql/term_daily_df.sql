-- Per kept term and publication day, articles and those containing the term.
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
dd AS (SELECT *, CASE WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN CAST(timezone('UTC', try_cast(published_at AS TIMESTAMPTZ)) AS DATE) END AS day FROM dcorp),
a AS (SELECT day, count(*) AS articles FROM dd WHERE day IS NOT NULL GROUP BY day),
h AS (SELECT t.term_id, dd.day, count(*) AS df FROM dd JOIN terms t ON contains(dd.body, t.q) WHERE dd.day IS NOT NULL GROUP BY 1, 2)
SELECT t.term_id, a.day, CAST(a.articles AS BIGINT) AS articles, CAST(coalesce(h.df, 0) AS BIGINT) AS df
FROM a CROSS JOIN terms t LEFT JOIN h ON h.day = a.day AND h.term_id = t.term_id
