-- Kept posts with non-letter runs replaced by one space.
WITH kept AS (SELECT tweet_id, text FROM tweets WHERE (text IS NOT NULL AND (length(text) >= 2 OR strlen(text) = 4)))
SELECT tweet_id, regexp_replace(text, '[^A-Za-z]+', ' ', 'g') AS clean FROM kept
