-- Token arrays of kept posts.
WITH kept AS (SELECT tweet_id, text FROM tweets WHERE (text IS NOT NULL AND (length(text) >= 2 OR strlen(text) = 4)))
SELECT tweet_id, list_filter(string_split(regexp_replace(regexp_replace(text, '[^A-Za-z]+', ' ', 'g'), '[RT][^\s]+', ' ', 'g'), ' '), lambda x: x <> '') AS tokens FROM kept
