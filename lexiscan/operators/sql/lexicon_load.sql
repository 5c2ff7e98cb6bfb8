-- The lookup table of both word lists.
WITH lex AS (
    SELECT word, bool_or(p) AS is_pos, bool_or(n) AS is_neg
    FROM (SELECT word, true AS p, false AS n FROM positive_lexicon
          UNION ALL SELECT word, false, true FROM negative_lexicon)
    GROUP BY word
)
SELECT word, is_pos, is_neg FROM lex
