-- Ten equal-width bins of majority P(spam) over its observed range.
WITH
-- include: majority_labels
, p AS (SELECT probs[2] AS p FROM majority_probs)
, r AS (SELECT min(p) AS lo, max(p) AS hi, (max(p) - min(p)) / 10.0 AS w FROM p)
, b AS (SELECT CASE WHEN r.hi = r.lo THEN 0 ELSE least(floor((p.p - r.lo) / r.w)::INT, 9) END AS bin FROM p, r)
SELECT g.range::INT AS bin, (SELECT lo FROM r) + g.range * (SELECT w FROM r) AS lo_edge,
  (SELECT count(*) FROM b WHERE b.bin = g.range)::BIGINT AS n
FROM range(0, 10) g
