-- Per UTC day, the ten hashtags carried by the most posts.
WITH posts AS (SELECT * FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY received_at) = 1),
t AS (SELECT DISTINCT tweet_id, CAST(timezone('UTC', created_at) AS DATE) AS day, lower(unnest(hashtags)) AS hashtag FROM posts),
c AS (SELECT day, hashtag, count(*) AS posts FROM t WHERE hashtag IS NOT NULL AND hashtag <> '' GROUP BY day, hashtag)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY posts DESC, hashtag) AS INTEGER) AS rank,
       hashtag, CAST(posts AS BIGINT) AS posts
FROM c QUALIFY rank <= 10
