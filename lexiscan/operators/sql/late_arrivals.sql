-- Per UTC creation day, late deliveries and the worst delay.
WITH posts AS (SELECT * FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY received_at) = 1),
d AS (SELECT CAST(timezone('UTC', created_at) AS DATE) AS day,
             CAST(floor((epoch_us(received_at) - epoch_us(created_at)) / 1e6) AS BIGINT) AS delay FROM posts)
SELECT day, CAST(count(*) AS BIGINT) AS posts, CAST(count(*) FILTER (WHERE delay > 3600) AS BIGINT) AS late_posts,
       CAST(count(*) FILTER (WHERE delay > 86400) AS BIGINT) AS late_over_day, CAST(max(delay) AS BIGINT) AS max_delay_seconds
FROM d GROUP BY day
