-- Per kept term and source, articles, matches and share.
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
a AS (SELECT source_name, count(*) AS articles FROM dcorp GROUP BY source_name),
h AS (SELECT t.term_id, c.source_name, count(*) AS df FROM dcorp c JOIN terms t ON contains(c.body, t.q) GROUP BY 1, 2)
SELECT t.term_id, a.source_name, CAST(a.articles AS BIGINT) AS articles, CAST(coalesce(h.df, 0) AS BIGINT) AS df,
       coalesce(h.df, 0) / a.articles AS share
FROM a CROSS JOIN terms t LEFT JOIN h ON h.source_name IS NOT DISTINCT FROM a.source_name AND h.term_id = t.term_id
