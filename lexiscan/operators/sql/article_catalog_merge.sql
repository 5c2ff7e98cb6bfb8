-- The article catalog keyed by url after merging all responses.
WITH elems AS (
    SELECT r.response_id, r.fetched_at, r.query, r.status, CAST(g - 1 AS INTEGER) AS position, r.articles[g] AS a
    FROM news_responses r, LATERAL (SELECT unnest(generate_series(1, coalesce(len(r.articles), 0))) AS g)
),
e AS (SELECT * FROM elems WHERE status = 'ok' AND a IS NOT NULL AND a.url IS NOT NULL)
SELECT a.url AS url, a.title AS title, a.description AS description, a.content AS content, a.source.name AS source_name,
       a.published_at AS published_at, min(fetched_at) OVER w AS first_fetched_at, max(fetched_at) OVER w AS last_fetched_at,
       CAST(count(*) OVER w AS BIGINT) AS times_seen
FROM e WINDOW w AS (PARTITION BY a.url)
QUALIFY row_number() OVER (PARTITION BY a.url ORDER BY fetched_at DESC, response_id DESC, position ASC) = 1
