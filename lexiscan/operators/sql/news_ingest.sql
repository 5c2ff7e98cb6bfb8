-- The landed article table: non-null elements of ok responses.
WITH elems AS (
    SELECT r.response_id, r.fetched_at, r.query, r.status, CAST(g - 1 AS INTEGER) AS position, r.articles[g] AS a
    FROM news_responses r, LATERAL (SELECT unnest(generate_series(1, coalesce(len(r.articles), 0))) AS g)
)
SELECT response_id, position, fetched_at, query, a.source.name AS source_name, a.author AS author,
       a.title AS title, a.description AS description, a.url AS url, a.published_at AS published_at, a.content AS content
FROM elems WHERE status = 'ok' AND a IS NOT NULL
