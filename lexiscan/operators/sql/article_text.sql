-- Searchable body of every non-null article.
WITH offs AS (
    SELECT response_id, fetched_at, articles,
           coalesce(sum(coalesce(len(articles), 0)) OVER (ORDER BY fetched_at, response_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
    FROM news_responses
),
corpus AS (
    SELECT o.response_id, start + g - 1 AS article_id, articles[g] AS a
    FROM offs o, LATERAL (SELECT unnest(generate_series(1, coalesce(len(articles), 0))) AS g)
)
SELECT article_id, regexp_replace(lower(concat_ws(' ', coalesce(a.content, 'null'), coalesce(a.description, 'null'), coalesce(a.title, 'null'))), '[^A-Za-z]+', ' ', 'g') AS body FROM corpus WHERE a IS NOT NULL
