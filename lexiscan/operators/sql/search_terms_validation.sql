-- Per search term, its lower-cased form and status.
WITH s AS (SELECT term_id, term, lower(term) AS normalized, regexp_full_match(term, '\s*') AS blank FROM search_terms),
f AS (SELECT s.*, min(CASE WHEN NOT blank THEN term_id END) OVER (PARTITION BY normalized) AS first_id FROM s)
SELECT term_id, term, normalized,
       CASE WHEN blank THEN 'blank' WHEN term_id > first_id THEN 'repeat'
            WHEN regexp_matches(normalized, '[^a-z ]') OR contains(normalized, '  ') THEN 'unmatchable' ELSE 'ok' END AS status
FROM f
