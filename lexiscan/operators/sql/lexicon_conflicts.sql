-- Values on both word lists with their first line numbers.
SELECT p.word, p.l AS positive_line_no, n.l AS negative_line_no
FROM (SELECT word, min(line_no) AS l FROM positive_lexicon GROUP BY word) p
JOIN (SELECT word, min(line_no) AS l FROM negative_lexicon GROUP BY word) n USING (word)
