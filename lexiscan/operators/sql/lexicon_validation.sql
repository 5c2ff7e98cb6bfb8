-- Line-by-line issues in the word lists.
WITH l AS (SELECT DISTINCT 'positive' AS list, line_no, word FROM positive_lexicon
           UNION ALL SELECT DISTINCT 'negative', line_no, word FROM negative_lexicon),
x AS (
    SELECT l.*, regexp_full_match(word, '\s*') AS blank,
           line_no > min(line_no) OVER (PARTITION BY list, word) AS repeated,
           EXISTS (SELECT 1 FROM l o WHERE o.word = l.word AND o.list <> l.list) AS on_both
    FROM l
)
SELECT list, line_no, word, 'blank' AS issue FROM x WHERE blank
UNION ALL SELECT list, line_no, word, 'padded' FROM x WHERE NOT blank AND (regexp_matches(word, '^\s') OR regexp_matches(word, '\s$'))
UNION ALL SELECT list, line_no, word, 'not_lower' FROM x WHERE word <> lower(word)
UNION ALL SELECT list, line_no, word, 'repeated' FROM x WHERE repeated
UNION ALL SELECT list, line_no, word, 'on_both' FROM x WHERE on_both
