-- Authors missing from accounts, with post counts.
SELECT user_id, CAST(count(DISTINCT tweet_id) AS BIGINT) AS posts, CAST(count(DISTINCT screen_name) AS BIGINT) AS handles,
       min(created_at) AS first_at
FROM tweets WHERE user_id NOT IN (SELECT user_id FROM accounts) GROUP BY user_id
