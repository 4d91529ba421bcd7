-- Tally over every test row and training prefix of the running-sum prediction.
WITH _ AS (SELECT 1)
-- include: cleaned_comment_rows
-- include: distance_rows
, split AS (SELECT *, row_no <= 300 AS test FROM num WHERE row_no <= 1500)
-- include: distance_pairs
, run AS (
  SELECT measure, gold,
    sum(CASE WHEN train_label = 1 THEN d ELSE 0 END) OVER w AS s1,
    sum(CASE WHEN train_label = 0 THEN d ELSE 0 END) OVER w AS s0
  FROM long_pairs
  WINDOW w AS (PARTITION BY measure, test_no ORDER BY train_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
, preds AS (SELECT measure, gold, CASE WHEN s1 < s0 THEN 1 ELSE 0 END AS pred FROM run)
SELECT c.measure, c.gold::INT AS gold, c.pred::INT AS pred, count(p.measure)::BIGINT AS n
FROM cells c LEFT JOIN preds p USING (measure, gold, pred) GROUP BY ALL
