-- Per distinct post and token, the token's occurrences.
WITH posts AS (SELECT * FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY received_at) = 1),
w AS (SELECT tweet_id, unnest(CASE WHEN (text IS NOT NULL AND (length(text) >= 2 OR strlen(text) = 4)) THEN list_filter(string_split(regexp_replace(regexp_replace(text, '[^A-Za-z]+', ' ', 'g'), '[RT][^\s]+', ' ', 'g'), ' '), lambda x: x <> '') END) AS word FROM posts)
SELECT tweet_id, word, CAST(count(*) AS BIGINT) AS n FROM w GROUP BY tweet_id, word
