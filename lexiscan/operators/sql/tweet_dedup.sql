-- One row per post with its delivery count.
SELECT tweet_id, any_value(created_at) AS created_at, any_value(received_at) AS received_at,
       any_value(user_id) AS user_id, any_value(screen_name) AS screen_name, any_value(text) AS text,
       any_value(lang) AS lang, any_value(source_app) AS source_app, any_value(retweet_of) AS retweet_of,
       any_value(reply_to) AS reply_to, any_value(hashtags) AS hashtags, any_value(retweet_count) AS retweet_count,
       any_value(favorite_count) AS favorite_count, any_value(place) AS place, CAST(count(*) AS BIGINT) AS deliveries
FROM tweets GROUP BY tweet_id
