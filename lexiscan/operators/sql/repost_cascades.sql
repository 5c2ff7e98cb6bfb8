-- Per original post, its repost cascade's reach.
WITH p AS (SELECT DISTINCT tweet_id, retweet_of AS link FROM tweets),
par AS (SELECT p.tweet_id, q.tweet_id AS parent FROM p LEFT JOIN p q ON p.link = q.tweet_id),
walk AS (
    WITH RECURSIVE w(tweet_id, cur, depth) AS (
        SELECT tweet_id, tweet_id, 0 FROM par
        UNION ALL
        SELECT w.tweet_id, par.parent, w.depth + 1 FROM w JOIN par ON par.tweet_id = w.cur
        WHERE par.parent IS NOT NULL AND w.depth < 5000
    )
    SELECT * FROM w
),
ends AS (SELECT tweet_id, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY tweet_id),
roots AS (
    SELECT e.tweet_id, CASE WHEN par.parent IS NULL THEN e.cur END AS root_id, CASE WHEN par.parent IS NULL THEN e.depth END AS depth
    FROM ends e JOIN par ON par.tweet_id = e.cur
),
posts AS (SELECT * FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY received_at) = 1)
SELECT r.root_id AS origin_id, CAST(count(*) AS BIGINT) AS reposts, CAST(count(DISTINCT p.user_id) AS BIGINT) AS reposters,
       CAST(max(r.depth) AS BIGINT) AS max_hops, min(p.created_at) AS first_repost_at
FROM roots r JOIN posts p USING (tweet_id) WHERE r.root_id IS NOT NULL AND r.depth > 0 GROUP BY r.root_id
