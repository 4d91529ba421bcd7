-- Lexicon polarity and subjectivity of every comment row.
WITH s AS (
  SELECT text, round(avg(l.polarity), 12) AS polarity, round(avg(l.subjectivity), 12) AS subjectivity
  FROM (SELECT text, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_'']+')) AS tok
        FROM (SELECT DISTINCT text FROM comments WHERE text IS NOT NULL)) t
  JOIN lexicon l ON l.word = t.tok GROUP BY text
)
SELECT c.comment_id,
  CASE WHEN c.text IS NULL THEN NULL ELSE coalesce(s.polarity, 0) END AS polarity,
  CASE WHEN c.text IS NULL THEN NULL ELSE coalesce(s.subjectivity, 0) END AS subjectivity
FROM comments c LEFT JOIN s USING (text)
