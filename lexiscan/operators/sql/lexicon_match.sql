-- Distinct tokens of distinct kept posts looked up in both lists.
WITH posts AS (SELECT * FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY received_at) = 1), lex AS (
    SELECT word, bool_or(p) AS is_pos, bool_or(n) AS is_neg
    FROM (SELECT word, true AS p, false AS n FROM positive_lexicon
          UNION ALL SELECT word, false, true FROM negative_lexicon)
    GROUP BY word
),
t AS (SELECT tweet_id, CASE WHEN (text IS NOT NULL AND (length(text) >= 2 OR strlen(text) = 4)) THEN list_filter(string_split(regexp_replace(regexp_replace(text, '[^A-Za-z]+', ' ', 'g'), '[RT][^\s]+', ' ', 'g'), ' '), lambda x: x <> '') END AS toks FROM posts WHERE (text IS NOT NULL AND (length(text) >= 2 OR strlen(text) = 4))),
w AS (SELECT tweet_id, CASE WHEN len(toks) = 0 THEN [NULL] ELSE list_distinct(toks) END AS ws FROM t),
e AS (SELECT tweet_id, unnest(ws) AS word FROM w)
SELECT e.tweet_id, e.word, coalesce(l.is_pos, false) AS is_pos, coalesce(l.is_neg, false) AS is_neg
FROM e LEFT JOIN lex l ON e.word = l.word
