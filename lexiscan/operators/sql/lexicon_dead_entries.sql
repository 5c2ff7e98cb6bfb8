-- Word-list lines that can never equal a token.
WITH l AS (SELECT DISTINCT 'positive' AS list, line_no, word FROM positive_lexicon
           UNION ALL SELECT DISTINCT 'negative', line_no, word FROM negative_lexicon),
r AS (SELECT list, line_no, word,
             CASE WHEN word = '' THEN 'empty' WHEN regexp_matches(word, '[^A-Za-z]') THEN 'non_letter'
                  WHEN regexp_matches(word, '[RT].') THEN 'rt_tail' END AS reason FROM l)
SELECT * FROM r WHERE reason IS NOT NULL
