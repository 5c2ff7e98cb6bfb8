-- Per url, elements, distinct versions and fetch span.
WITH elems AS (
    SELECT r.response_id, r.fetched_at, r.query, r.status, CAST(g - 1 AS INTEGER) AS position, r.articles[g] AS a
    FROM news_responses r, LATERAL (SELECT unnest(generate_series(1, coalesce(len(r.articles), 0))) AS g)
)
SELECT a.url AS url, CAST(count(*) AS BIGINT) AS elements,
       CAST(count(DISTINCT (a.title, a.content)) AS BIGINT) AS versions,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM elems WHERE a IS NOT NULL AND a.url IS NOT NULL GROUP BY a.url
