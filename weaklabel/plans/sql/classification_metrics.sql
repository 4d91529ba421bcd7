-- Accuracy, precision, recall and F1 of majority labels against gold, class 1 positive.
WITH
-- include: majority_labels
, c AS (
  SELECT count(*)::BIGINT AS n,
    count(*) FILTER (WHERE label = 1 AND weak_label = 1)::BIGINT AS tp,
    count(*) FILTER (WHERE label <> 1 AND weak_label = 1)::BIGINT AS fp,
    count(*) FILTER (WHERE label = 1 AND weak_label <> 1)::BIGINT AS fn,
    count(*) FILTER (WHERE label <> 1 AND weak_label <> 1)::BIGINT AS tn
  FROM majority_probs WHERE weak_label >= 0 AND label IS NOT NULL
)
, r AS (
  SELECT *, (tp + tn) / nullif(n, 0) AS accuracy, tp / nullif(tp + fp, 0) AS precision,
    tp / nullif(tp + fn, 0) AS recall FROM c
)
SELECT *, 2 * precision * recall / nullif(precision + recall, 0) AS f1 FROM r
