-- Delivered posts and articles including null ones.
SELECT CAST((SELECT count(*) FROM tweets) AS BIGINT) AS posts, CAST((SELECT coalesce(sum(coalesce(len(articles), 0)), 0) FROM news_responses) AS BIGINT) AS articles
