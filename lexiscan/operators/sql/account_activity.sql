-- Posts per author and UTC day with first and last time.
WITH posts AS (SELECT * FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY received_at) = 1)
SELECT user_id, CAST(timezone('UTC', created_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS posts, min(created_at) AS first_at, max(created_at) AS last_at
FROM posts GROUP BY 1, 2
