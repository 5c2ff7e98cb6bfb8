-- Token counts per language.
WITH posts AS (SELECT * FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY received_at) = 1),
t AS (SELECT lang, coalesce(len(CASE WHEN (text IS NOT NULL AND (length(text) >= 2 OR strlen(text) = 4)) THEN list_filter(string_split(regexp_replace(regexp_replace(text, '[^A-Za-z]+', ' ', 'g'), '[RT][^\s]+', ' ', 'g'), ' '), lambda x: x <> '') END), 0) AS n FROM posts)
SELECT lang, CAST(count(*) AS BIGINT) AS posts, CAST(count(*) FILTER (WHERE n = 0) AS BIGINT) AS tokenless,
       avg(n) AS mean_tokens, CAST(max(n) AS BIGINT) AS max_tokens
FROM t GROUP BY lang
