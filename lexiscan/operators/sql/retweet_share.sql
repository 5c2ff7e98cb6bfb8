-- Per UTC creation day, reposts, replies and RT-marked texts.
WITH posts AS (SELECT * FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY received_at) = 1)
SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS posts,
       CAST(count(retweet_of) AS BIGINT) AS reposts, CAST(count(reply_to) AS BIGINT) AS replies,
       CAST(count(*) FILTER (WHERE starts_with(text, 'RT @')) AS BIGINT) AS rt_marked
FROM posts GROUP BY 1
