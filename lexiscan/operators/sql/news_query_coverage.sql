-- Per query: responses, ok responses, elements, distinct urls.
WITH elems AS (
    SELECT r.response_id, r.fetched_at, r.query, r.status, CAST(g - 1 AS INTEGER) AS position, r.articles[g] AS a
    FROM news_responses r, LATERAL (SELECT unnest(generate_series(1, coalesce(len(r.articles), 0))) AS g)
),
e AS (SELECT query, count(*) FILTER (WHERE a IS NOT NULL) AS elements, count(DISTINCT a.url) AS urls FROM elems GROUP BY query),
r AS (SELECT query, count(*) AS responses, count(*) FILTER (WHERE status = 'ok') AS ok FROM news_responses GROUP BY query)
SELECT r.query, CAST(r.responses AS BIGINT) AS responses, CAST(r.ok AS BIGINT) AS ok_responses,
       CAST(coalesce(e.elements, 0) AS BIGINT) AS elements, CAST(coalesce(e.urls, 0) AS BIGINT) AS distinct_urls
FROM r LEFT JOIN e USING (query)
