-- Lexicon sentiment per distinct non-NULL text: mean over lower-cased tokens with a value.
, text_sentiment AS MATERIALIZED (
  SELECT text, round(avg(l.polarity), 12) AS polarity, round(avg(l.subjectivity), 12) AS subjectivity
  FROM (SELECT text, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_'']+')) AS tok
        FROM (SELECT DISTINCT text FROM comments WHERE text IS NOT NULL)) t
  JOIN lexicon l ON l.word = t.tok GROUP BY text
)
