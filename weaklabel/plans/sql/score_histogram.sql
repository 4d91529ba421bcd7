-- Polarity counts per gold class on ten shared equal-width bins.
WITH
-- include: comment_votes
, p AS (SELECT label, pol AS p FROM comment_features WHERE text IS NOT NULL AND label IS NOT NULL)
, r AS (SELECT min(p) AS lo, max(p) AS hi, (max(p) - min(p)) / 10.0 AS w FROM p)
, b AS (SELECT label, CASE WHEN r.hi = r.lo THEN 0 ELSE least(floor((p.p - r.lo) / r.w)::INT, 9) END AS bin FROM p, r)
, g AS (SELECT l.label, s.range::INT AS bin FROM (SELECT DISTINCT label FROM p) l, range(0, 10) s)
SELECT g.label, g.bin, (SELECT lo FROM r) + g.bin * (SELECT w FROM r) AS lo_edge,
  (SELECT count(*) FROM b WHERE b.bin = g.bin AND b.label = g.label)::BIGINT AS n
FROM g
