-- Posts that cannot be scored or attributed, one row per reason.
WITH posts AS (SELECT * FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY received_at) = 1),
r AS (
    SELECT tweet_id, 'null_text' AS reason FROM posts WHERE text IS NULL
    UNION ALL SELECT tweet_id, 'too_short' FROM posts WHERE text IS NOT NULL AND NOT (text IS NOT NULL AND (length(text) >= 2 OR strlen(text) = 4))
    UNION ALL SELECT tweet_id, 'no_tokens' FROM posts WHERE (text IS NOT NULL AND (length(text) >= 2 OR strlen(text) = 4)) AND len(list_filter(string_split(regexp_replace(regexp_replace(text, '[^A-Za-z]+', ' ', 'g'), '[RT][^\s]+', ' ', 'g'), ' '), lambda x: x <> '')) = 0
    UNION ALL SELECT tweet_id, 'unknown_user' FROM posts WHERE user_id NOT IN (SELECT user_id FROM accounts)
)
SELECT * FROM r
