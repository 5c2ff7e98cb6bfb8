-- The IDF report computed over distinct posts.
WITH posts AS (SELECT * FROM tweets QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY received_at) = 1), terms AS (
    SELECT min(term_id) AS term_id, lower(term) AS q
    FROM search_terms
    WHERE NOT regexp_full_match(term, '\s*')
    GROUP BY lower(term)
),
b AS (SELECT tweet_id, regexp_replace(lower(text), '[^A-Za-z]+', ' ', 'g') AS body FROM posts),
n AS (SELECT count(*) AS n FROM b),
d AS (SELECT t.term_id, count(b.tweet_id) AS df FROM terms t LEFT JOIN b ON b.body IS NOT NULL AND contains(b.body, t.q) GROUP BY t.term_id)
SELECT term_id, CAST(n AS BIGINT) AS totalDocuments, CAST(df AS BIGINT) AS documentFrequency,
       CASE WHEN df > 0 THEN CAST(n // df AS DOUBLE) END AS ratio,
       CASE WHEN df > 0 THEN floor(100 * log10(CAST(n // df AS DOUBLE))) / 100 END AS idf
FROM d, n
