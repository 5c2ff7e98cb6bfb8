-- Log-odds of tokens in positive versus negative labelled posts.
WITH cleaned AS (
    SELECT tweet_id, annotator_id, annotation_id, labeled_at,
           lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) AS label
    FROM tweet_annotations
),
votes AS (
    SELECT tweet_id, annotator_id, label FROM cleaned
    WHERE label IN ('positive', 'negative', 'neutral')
    QUALIFY row_number() OVER (PARTITION BY tweet_id, annotator_id ORDER BY labeled_at DESC, annotation_id DESC) = 1
),
consensus AS (
    SELECT tweet_id, count(*) AS votes,
           count(*) FILTER (WHERE label = 'positive') AS p,
           count(*) FILTER (WHERE label = 'negative') AS n,
           count(*) FILTER (WHERE label = 'neutral') AS u
    FROM votes GROUP BY tweet_id
),
cons AS (
    SELECT *, CASE WHEN p > n AND p > u THEN 'positive' WHEN n > p AND n > u THEN 'negative'
                   WHEN u > p AND u > n THEN 'neutral' END AS label
    FROM consensus
), posts AS (SELECT * FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY received_at) = 1),
lp AS (SELECT p.tweet_id, c.label, CASE WHEN (text IS NOT NULL AND (length(text) >= 2 OR strlen(text) = 4)) THEN list_filter(string_split(regexp_replace(regexp_replace(text, '[^A-Za-z]+', ' ', 'g'), '[RT][^\s]+', ' ', 'g'), ' '), lambda x: x <> '') END AS toks FROM posts p JOIN cons c USING (tweet_id) WHERE c.label IN ('positive', 'negative')),
tot AS (SELECT count(*) FILTER (WHERE label = 'positive') AS pos_posts, count(*) FILTER (WHERE label = 'negative') AS neg_posts FROM lp),
w AS (SELECT DISTINCT tweet_id, label, lower(unnest(toks)) AS token FROM lp),
c AS (SELECT token, count(*) FILTER (WHERE label = 'positive') AS a, count(*) FILTER (WHERE label = 'negative') AS b FROM w GROUP BY token)
SELECT token, CAST(a AS BIGINT) AS a, CAST(b AS BIGINT) AS b,
       ln((a + 1) / (pos_posts - a + 1)) - ln((b + 1) / (neg_posts - b + 1)) AS log_odds
FROM c, tot WHERE a + b >= 5
