-- Per word-list entry, posts and occurrences of equal tokens.
WITH posts AS (SELECT * FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY received_at) = 1), lex AS (
    SELECT word, bool_or(p) AS is_pos, bool_or(n) AS is_neg
    FROM (SELECT word, true AS p, false AS n FROM positive_lexicon
          UNION ALL SELECT word, false, true FROM negative_lexicon)
    GROUP BY word
),
w AS (SELECT tweet_id, unnest(CASE WHEN (text IS NOT NULL AND (length(text) >= 2 OR strlen(text) = 4)) THEN list_filter(string_split(regexp_replace(regexp_replace(text, '[^A-Za-z]+', ' ', 'g'), '[RT][^\s]+', ' ', 'g'), ' '), lambda x: x <> '') END) AS word FROM posts),
c AS (SELECT word, count(DISTINCT tweet_id) AS posts, count(*) AS occ FROM w GROUP BY word)
SELECT l.word, l.is_pos, l.is_neg, CAST(coalesce(c.posts, 0) AS BIGINT) AS posts, CAST(coalesce(c.occ, 0) AS BIGINT) AS occurrences
FROM lex l LEFT JOIN c USING (word)
