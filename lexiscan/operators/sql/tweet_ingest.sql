-- The landed posts table: one row per post with text, plus its UTC date.
WITH posts AS (SELECT * FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY received_at) = 1)
SELECT *, CAST(timezone('UTC', created_at) AS DATE) AS created_date FROM posts WHERE text IS NOT NULL
