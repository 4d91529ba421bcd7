-- Comments per ordered pair of distinct rules and pair of votes.
WITH
-- include: comment_votes
, rules AS (
  SELECT * FROM (VALUES ('my',0),('subscribe',1),('link',2),('please',3),('song',4),('check_out',5),
                        ('short',6),('person',7),('polarity',8),('subjectivity',9)) r(rule, j)
)
SELECT ra.rule AS rule_a, rb.rule AS rule_b, c.votes[ra.j + 1] AS a, c.votes[rb.j + 1] AS b, count(*)::BIGINT AS n
FROM comment_votes c, rules ra, rules rb WHERE ra.j <> rb.j
GROUP BY 1, 2, 3, 4
