-- Posts with their ids and text.
SELECT tweet_id, text FROM tweets
