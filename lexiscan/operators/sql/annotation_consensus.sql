-- Consensus label per post from each annotator's latest valid vote.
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
)
SELECT tweet_id, CAST(votes AS BIGINT) AS votes, CAST(p AS BIGINT) AS positive, CAST(n AS BIGINT) AS negative,
       CAST(u AS BIGINT) AS neutral, label FROM cons
