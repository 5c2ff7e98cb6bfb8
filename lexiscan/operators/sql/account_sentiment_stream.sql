-- Final per-author polarity counts of the streaming job.
WITH posts AS (SELECT * FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY received_at) = 1), lex AS (
    SELECT word, bool_or(p) AS is_pos, bool_or(n) AS is_neg
    FROM (SELECT word, true AS p, false AS n FROM positive_lexicon
          UNION ALL SELECT word, false, true FROM negative_lexicon)
    GROUP BY word
), tok AS (SELECT *, CASE WHEN (text IS NOT NULL AND (length(text) >= 2 OR strlen(text) = 4)) THEN list_filter(string_split(regexp_replace(regexp_replace(text, '[^A-Za-z]+', ' ', 'g'), '[RT][^\s]+', ' ', 'g'), ' '), lambda x: x <> '') END AS tokens FROM posts),
hits AS (
    SELECT tweet_id, count(*) FILTER (WHERE is_pos) AS np, count(*) FILTER (WHERE is_neg) AS nn
    FROM (SELECT tweet_id, unnest(list_distinct(tokens)) AS w FROM tok) JOIN lex ON w = word
    GROUP BY tweet_id
),
scored AS (
    SELECT t.*,
           CASE WHEN len(t.tokens) > 0 THEN coalesce(h.np, 0) END AS positive_count,
           CASE WHEN len(t.tokens) > 0 THEN coalesce(h.nn, 0) END AS negative_count,
           CASE WHEN len(t.tokens) > 0 THEN
               CASE WHEN coalesce(h.np, 0) = coalesce(h.nn, 0) THEN 'Neutral'
                    WHEN coalesce(h.nn, 0) > coalesce(h.np, 0) THEN 'Negative' ELSE 'Positive' END
           END AS polarity
    FROM tok t LEFT JOIN hits h USING (tweet_id)
)
SELECT user_id, CAST(count(*) AS BIGINT) AS posts,
       CAST(count(*) FILTER (WHERE polarity = 'Positive') AS BIGINT) AS positive,
       CAST(count(*) FILTER (WHERE polarity = 'Negative') AS BIGINT) AS negative,
       CAST(count(*) FILTER (WHERE polarity = 'Neutral') AS BIGINT) AS neutral,
       CAST(count(*) FILTER (WHERE polarity IS NULL) AS BIGINT) AS unscored FROM scored GROUP BY user_id
