-- Held-out comments whose text is that of a training comment, but for case and white space.
WITH
-- include: clean_comments
-- include: comment_splits
, texts AS (
  SELECT comment_id, split, nullif(trim(regexp_replace(lower(text), '[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x85]+', ' ', 'g')), '') AS same
  FROM comment_splits
)
SELECT h.comment_id, h.split, count(*) AS n_train
FROM texts h JOIN texts t ON t.split = 'train' AND h.split <> 'train' AND t.same = h.same
GROUP BY ALL
