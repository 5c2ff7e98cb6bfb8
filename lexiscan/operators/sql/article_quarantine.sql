-- Article elements of ok responses unfit for analysis, per reason.
WITH elems AS (
    SELECT r.response_id, r.fetched_at, r.query, r.status, CAST(g - 1 AS INTEGER) AS position, r.articles[g] AS a
    FROM news_responses r, LATERAL (SELECT unnest(generate_series(1, coalesce(len(r.articles), 0))) AS g)
),
e AS (SELECT * FROM elems WHERE status = 'ok')
SELECT response_id, position, 'null_element' AS reason FROM e WHERE a IS NULL
UNION ALL SELECT response_id, position, 'no_url' FROM e WHERE a IS NOT NULL AND coalesce(a.url, '') = ''
UNION ALL SELECT response_id, position, 'no_content' FROM e WHERE a IS NOT NULL AND coalesce(a.content, '') = ''
UNION ALL SELECT response_id, position, 'bad_published_at' FROM e WHERE a IS NOT NULL AND CASE WHEN regexp_full_match(a.published_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN CAST(timezone('UTC', try_cast(a.published_at AS TIMESTAMPTZ)) AS DATE) END IS NULL
