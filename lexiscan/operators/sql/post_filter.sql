-- Delivered posts with text of at least two UTF-16 units.
WITH kept AS (SELECT tweet_id, text FROM tweets WHERE (text IS NOT NULL AND (length(text) >= 2 OR strlen(text) = 4)))
SELECT * FROM kept
