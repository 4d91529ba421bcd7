-- Per review rule: polarity, coverage, overlaps, conflicts and accuracy against ratings.
WITH _ AS (SELECT 1)
-- include: book_overlap
-- include: review_votes
, rules AS (
  SELECT * FROM (VALUES ('stars',0),('shared_author',1),('polarity_positive',2),('subjectivity_positive',3),
                        ('polarity_negative',4)) r(rule, j)
)
, stats AS (
  SELECT label, votes,
    len(list_filter(votes, lambda v: v >= 0)) AS n_votes,
    len(list_distinct(list_filter(votes, lambda v: v >= 0))) AS n_distinct
  FROM votes
)
, per AS (SELECT r.rule, r.j, s.label, s.votes[r.j + 1] AS v, s.n_votes, s.n_distinct FROM stats s, rules r)
SELECT rule, j,
  coalesce(list_sort(list_distinct(list(v) FILTER (WHERE v >= 0))), []::INT[]) AS polarity,
  count(*) FILTER (WHERE v >= 0) / count(*) AS coverage,
  count(*) FILTER (WHERE v >= 0 AND n_votes >= 2) / count(*) AS overlaps,
  count(*) FILTER (WHERE v >= 0 AND n_distinct >= 2) / count(*) AS conflicts,
  count(*) FILTER (WHERE v >= 0 AND label IS NOT NULL AND v = label)::BIGINT AS correct,
  count(*) FILTER (WHERE v >= 0 AND label IS NOT NULL AND v <> label)::BIGINT AS incorrect,
  (count(*) FILTER (WHERE v >= 0 AND label IS NOT NULL AND v = label))
    / nullif(count(*) FILTER (WHERE v >= 0 AND label IS NOT NULL), 0) AS emp_acc
FROM per GROUP BY rule, j
