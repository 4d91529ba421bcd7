-- Votes of the five review rules per distinct interaction.
, review_sentiment AS (
  SELECT review_text, round(avg(l.polarity), 12) AS polarity, round(avg(l.subjectivity), 12) AS subjectivity
  FROM (SELECT review_text, unnest(regexp_extract_all(lower(review_text), '[\p{L}\p{N}_'']+')) AS tok
        FROM (SELECT DISTINCT review_text FROM interactions WHERE review_text IS NOT NULL)) t
  JOIN lexicon l ON l.word = t.tok GROUP BY review_text
)
, feats AS (
  SELECT o.user_idx, o.book_idx, o.rating, lower(o.review_text) AS r, o.n_same,
    CASE WHEN o.review_text IS NULL THEN NULL ELSE coalesce(s.polarity, 0) END AS pol,
    CASE WHEN o.review_text IS NULL THEN NULL ELSE coalesce(s.subjectivity, 0) END AS subj
  FROM book_overlap o LEFT JOIN review_sentiment s USING (review_text)
)
, votes AS (
  SELECT user_idx, book_idx, rating AS label, [
    CASE WHEN r IS NULL THEN -1
         WHEN contains(r, 'one star') OR contains(r, '1 star') OR contains(r, 'two star') OR contains(r, '2 star')
           OR contains(r, '3 star') OR contains(r, 'three star') OR contains(r, '3.5 star') OR contains(r, '2.5 star')
           OR contains(r, '1 out of 5') OR contains(r, '2 out of 5') OR contains(r, '3 out of 5') THEN 0
         WHEN contains(r, '5 stars') OR contains(r, 'five stars') OR contains(r, 'four stars') OR contains(r, '4 stars')
           OR contains(r, '4.5 stars') THEN 1
         ELSE -1 END,
    CASE WHEN n_same > 15 THEN 1 ELSE -1 END,
    CASE WHEN pol > 0.3 THEN 1 ELSE -1 END,
    CASE WHEN subj > 0.75 THEN 1 ELSE -1 END,
    CASE WHEN pol < 0 THEN 0 ELSE -1 END
  ] AS votes
  FROM feats
)
