-- Post sentiment rules applied to distinct articles, per source.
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
), lex AS (
    SELECT word, bool_or(p) AS is_pos, bool_or(n) AS is_neg
    FROM (SELECT word, true AS p, false AS n FROM positive_lexicon
          UNION ALL SELECT word, false, true FROM negative_lexicon)
    GROUP BY word
),
tok AS (SELECT url AS tweet_id, source_name, list_filter(string_split(regexp_replace(regexp_replace(concat_ws(' ', title, description, content), '[^A-Za-z]+', ' ', 'g'), '[RT][^\s]+', ' ', 'g'), ' '), lambda x: x <> '') AS tokens FROM dcorp),
hits AS (
    SELECT tweet_id, count(*) FILTER (WHERE is_pos) AS np, count(*) FILTER (WHERE is_neg) AS nn
    FROM (SELECT tweet_id, unnest(list_distinct(tokens)) AS w FROM tok) JOIN lex ON w = word GROUP BY tweet_id
),
scored AS (
    SELECT t.source_name, CASE WHEN len(t.tokens) > 0 THEN
        CASE WHEN coalesce(np, 0) = coalesce(nn, 0) THEN 'Neutral' WHEN coalesce(nn, 0) > coalesce(np, 0) THEN 'Negative' ELSE 'Positive' END END AS polarity
    FROM tok t LEFT JOIN hits h USING (tweet_id)
)
SELECT source_name, CAST(count(*) AS BIGINT) AS articles,
       CAST(count(*) FILTER (WHERE polarity = 'Positive') AS BIGINT) AS positive,
       CAST(count(*) FILTER (WHERE polarity = 'Negative') AS BIGINT) AS negative,
       CAST(count(*) FILTER (WHERE polarity = 'Neutral') AS BIGINT) AS neutral,
       CAST(count(*) FILTER (WHERE polarity IS NULL) AS BIGINT) AS unscored
FROM scored GROUP BY source_name
