-- Confusion matrix per measure of the summed-distance classifier.
WITH _ AS (SELECT 1)
-- include: cleaned_comment_rows
-- include: distance_rows
, split AS (SELECT *, row_no > (SELECT count(*) * 4 // 5 FROM num) AS test FROM num)
-- include: distance_pairs
, sums AS (
  SELECT measure, test_no, gold, coalesce(sum(d) FILTER (WHERE train_label = 1), 0) AS spam,
    coalesce(sum(d) FILTER (WHERE train_label = 0), 0) AS ham
  FROM long_pairs GROUP BY ALL
)
, preds AS (SELECT measure, gold, CASE WHEN spam < ham AND ham - spam >= 1e-9 * ham THEN 1 ELSE 0 END AS pred FROM sums)
SELECT c.measure, c.gold::INT AS gold, c.pred::INT AS pred, count(p.measure)::BIGINT AS n
FROM cells c LEFT JOIN preds p USING (measure, gold, pred) GROUP BY ALL
