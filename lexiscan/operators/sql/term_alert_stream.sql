-- First alert per kept term and url whose version contains the term.
WITH elems AS (
    SELECT r.response_id, r.fetched_at, r.query, r.status, CAST(g - 1 AS INTEGER) AS position, r.articles[g] AS a
    FROM news_responses r, LATERAL (SELECT unnest(generate_series(1, coalesce(len(r.articles), 0))) AS g)
), terms AS (
    SELECT min(term_id) AS term_id, lower(term) AS q
    FROM search_terms
    WHERE NOT regexp_full_match(term, '\s*')
    GROUP BY lower(term)
),
h AS (SELECT t.term_id, e.a.url AS url, e.fetched_at, e.response_id FROM elems e JOIN terms t
      ON e.a IS NOT NULL AND e.a.url IS NOT NULL AND contains(regexp_replace(lower(concat_ws(' ', coalesce(e.a.content, 'null'), coalesce(e.a.description, 'null'), coalesce(e.a.title, 'null'))), '[^A-Za-z]+', ' ', 'g'), t.q))
SELECT term_id, url, fetched_at AS first_fetched_at, response_id FROM h
QUALIFY row_number() OVER (PARTITION BY term_id, url ORDER BY fetched_at, response_id) = 1
