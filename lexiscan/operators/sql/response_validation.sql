-- Per response, usability, nulls and repeated urls.
WITH elems AS (
    SELECT r.response_id, r.fetched_at, r.query, r.status, CAST(g - 1 AS INTEGER) AS position, r.articles[g] AS a
    FROM news_responses r, LATERAL (SELECT unnest(generate_series(1, coalesce(len(r.articles), 0))) AS g)
),
rep AS (
    SELECT response_id, count(*) FILTER (WHERE a IS NULL) AS nulls,
           count(*) FILTER (WHERE a IS NOT NULL AND a.url IS NOT NULL) - count(DISTINCT a.url) AS repeated
    FROM elems GROUP BY response_id
)
SELECT r.response_id, coalesce(r.status = 'ok' AND r.articles IS NOT NULL, false) AS usable,
       CAST(len(r.articles) AS INTEGER) AS articles,
       CAST(CASE WHEN r.articles IS NOT NULL THEN coalesce(rep.nulls, 0) END AS INTEGER) AS null_elements,
       CAST(CASE WHEN r.articles IS NOT NULL THEN coalesce(rep.repeated, 0) END AS INTEGER) AS repeated_urls,
       CAST(r.total_results - len(r.articles) AS BIGINT) AS reported_gap
FROM news_responses r LEFT JOIN rep USING (response_id)
