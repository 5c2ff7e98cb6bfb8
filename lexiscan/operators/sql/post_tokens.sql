-- Token occurrences of every distinct kept post, 0-based positions.
WITH posts AS (SELECT * FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY received_at) = 1),
t AS (SELECT tweet_id, CASE WHEN (text IS NOT NULL AND (length(text) >= 2 OR strlen(text) = 4)) THEN list_filter(string_split(regexp_replace(regexp_replace(text, '[^A-Za-z]+', ' ', 'g'), '[RT][^\s]+', ' ', 'g'), ' '), lambda x: x <> '') END AS toks FROM posts)
SELECT tweet_id, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position, unnest(toks) AS token
FROM t WHERE len(toks) > 0
