-- Document frequency and IDF of every word of the corpus.
WITH offs AS (
    SELECT response_id, fetched_at, articles,
           coalesce(sum(coalesce(len(articles), 0)) OVER (ORDER BY fetched_at, response_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
    FROM news_responses
),
corpus AS (
    SELECT o.response_id, start + g - 1 AS article_id, articles[g] AS a
    FROM offs o, LATERAL (SELECT unnest(generate_series(1, coalesce(len(articles), 0))) AS g)
),
n AS (SELECT count(*) AS n FROM corpus),
w AS (SELECT DISTINCT article_id, unnest(list_filter(string_split(regexp_replace(lower(concat_ws(' ', coalesce(a.content, 'null'), coalesce(a.description, 'null'), coalesce(a.title, 'null'))), '[^A-Za-z]+', ' ', 'g'), ' '), lambda x: x <> '')) AS word FROM corpus WHERE a IS NOT NULL),
d AS (SELECT word, count(*) AS df FROM w GROUP BY word)
SELECT word, CAST(df AS BIGINT) AS df, CAST(n // df AS DOUBLE) AS ratio, floor(100 * log10(CAST(n // df AS DOUBLE))) / 100 AS idf
FROM d, n
