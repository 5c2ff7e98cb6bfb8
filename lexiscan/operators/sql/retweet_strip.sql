-- Cleaned posts without capital R/T word tails.
WITH kept AS (SELECT tweet_id, text FROM tweets WHERE (text IS NOT NULL AND (length(text) >= 2 OR strlen(text) = 4)))
SELECT tweet_id, regexp_replace(regexp_replace(text, '[^A-Za-z]+', ' ', 'g'), '[RT][^\s]+', ' ', 'g') AS stripped FROM kept
