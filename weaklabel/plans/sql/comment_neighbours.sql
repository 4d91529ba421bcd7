-- Per comment, the five other comments whose sets of characters are most like its own, by all pairs.
WITH _ AS (SELECT 1)
-- include: cleaned_comment_rows
, one AS (SELECT comment_id, min(text) AS text FROM cleaned_comment_rows WHERE comment_id IS NOT NULL GROUP BY comment_id)
, masks AS (
  SELECT comment_id, list_sum(list_transform(range(1, 66), lambda i: CASE WHEN contains(text, substr(
    'abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789/'' ', i, 1)) THEN 1::HUGEINT << (i - 1)::INT ELSE 0 END))::HUGEINT AS chars
  FROM one
)
, pairs AS (
  SELECT a.comment_id, b.comment_id AS neighbour_id, 1 - bit_count(a.chars & b.chars) / bit_count(a.chars | b.chars) AS distance
  FROM masks a, masks b WHERE a.comment_id <> b.comment_id
)
SELECT comment_id, rank::INT AS rank, neighbour_id, distance
FROM (SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY distance, neighbour_id) AS rank FROM pairs) WHERE rank <= 5
