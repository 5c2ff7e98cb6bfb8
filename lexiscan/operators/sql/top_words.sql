-- The 100 tokens used by the most posts.
WITH posts AS (SELECT * FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY received_at) = 1),
w AS (SELECT tweet_id, unnest(CASE WHEN (text IS NOT NULL AND (length(text) >= 2 OR strlen(text) = 4)) THEN list_filter(string_split(regexp_replace(regexp_replace(text, '[^A-Za-z]+', ' ', 'g'), '[RT][^\s]+', ' ', 'g'), ' '), lambda x: x <> '') END) AS token FROM posts),
c AS (SELECT token, count(DISTINCT tweet_id) AS posts, count(*) AS occurrences FROM w GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY posts DESC, occurrences DESC, token) AS INTEGER) AS rank, token,
       CAST(posts AS BIGINT) AS posts, CAST(occurrences AS BIGINT) AS occurrences
FROM c QUALIFY rank <= 100
