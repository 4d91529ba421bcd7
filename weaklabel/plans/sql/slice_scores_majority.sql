-- Majority-vote accuracy and F1 per slice and overall.
WITH
-- include: comment_votes
, maj AS (
  SELECT v.comment_id, v.text, f.pol, v.label AS gold,
    len(list_filter(v.votes, lambda x: x = 1)) AS ns, len(list_filter(v.votes, lambda x: x = 0)) AS nh
  FROM comment_votes v JOIN comment_features f ON f.comment_id = v.comment_id
)
, slice_input AS (SELECT comment_id, text, pol, gold, CASE WHEN ns > nh THEN 1 ELSE 0 END AS pred
                  FROM maj WHERE gold IS NOT NULL AND ns <> nh)
-- include: comment_slices
, long AS (
  SELECT 'overall' AS slice, gold, pred FROM comment_slices
  UNION ALL SELECT 'short_link', gold, pred FROM comment_slices WHERE short_link
  UNION ALL SELECT 'subscribe', gold, pred FROM comment_slices WHERE subscribe
  UNION ALL SELECT 'please', gold, pred FROM comment_slices WHERE please
  UNION ALL SELECT 'check_out', gold, pred FROM comment_slices WHERE check_out
  UNION ALL SELECT 'short', gold, pred FROM comment_slices WHERE short
  UNION ALL SELECT 'polarity', gold, pred FROM comment_slices WHERE polarity_slice
)
, names AS (SELECT unnest(['overall','short_link','subscribe','please','check_out','short','polarity']) AS slice)
, c AS (
  SELECT n.slice, count(l.gold) AS n, sum(CASE WHEN l.gold = l.pred THEN 1 ELSE 0 END) AS ok,
    sum(CASE WHEN l.gold = 1 AND l.pred = 1 THEN 1 ELSE 0 END) AS tp,
    sum(CASE WHEN l.gold <> 1 AND l.pred = 1 THEN 1 ELSE 0 END) AS fp,
    sum(CASE WHEN l.gold = 1 AND l.pred <> 1 THEN 1 ELSE 0 END) AS fn
  FROM names n LEFT JOIN long l USING (slice) GROUP BY n.slice
)
, m AS (
  SELECT slice, n, CASE WHEN n > 0 THEN ok / n END AS accuracy,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS p, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS r
  FROM c
)
SELECT slice, n::BIGINT AS n, accuracy::DOUBLE AS accuracy,
  CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) END::DOUBLE AS f1
FROM m
