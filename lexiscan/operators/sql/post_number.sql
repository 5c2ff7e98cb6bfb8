-- The report's post numbers: delivered posts with tokens numbered by receive order.
WITH kept AS (
    SELECT tweet_id, received_at, text FROM tweets
    WHERE text IS NOT NULL AND (length(text) >= 2 OR strlen(text) = 4)
),
posts AS (SELECT DISTINCT tweet_id, received_at, text FROM kept),
tok AS (
    SELECT tweet_id, received_at,
           list_sort(list_distinct(list_filter(string_split(
               regexp_replace(regexp_replace(text, '[^A-Za-z]+', ' ', 'g'), '[RT][^\s]+', ' ', 'g'), ' '),
               lambda x: x <> ''))) AS toks
    FROM posts
),
lex AS (
    SELECT word, bool_or(p) AS is_pos, bool_or(n) AS is_neg
    FROM (SELECT word, true AS p, false AS n FROM positive_lexicon
          UNION ALL SELECT word, false, true FROM negative_lexicon)
    GROUP BY word
),
words AS (SELECT tweet_id, unnest(toks) AS w FROM tok),
hits AS (
    SELECT tweet_id,
           list_sort(list(w) FILTER (WHERE is_pos)) AS pw,
           list_sort(list(w) FILTER (WHERE is_neg)) AS nw,
           count(*) FILTER (WHERE is_pos) AS np,
           count(*) FILTER (WHERE is_neg) AS nn
    FROM words JOIN lex ON w = word
    GROUP BY tweet_id
),
scored AS (
    SELECT t.tweet_id, t.received_at, t.toks, h.pw, h.nw,
           coalesce(h.np, 0) AS np, coalesce(h.nn, 0) AS nn, len(t.toks) > 0 AS has
    FROM tok t LEFT JOIN hits h USING (tweet_id)
),
delivered AS (SELECT s.* FROM kept k JOIN scored s USING (tweet_id))
SELECT tweet_id,
       CASE WHEN has THEN CAST(row_number() OVER (PARTITION BY has ORDER BY received_at, tweet_id) AS BIGINT) END AS tweetNumber
FROM delivered
