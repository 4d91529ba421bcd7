-- Co-occurrence rates of all pairs of (rule, vote) indicators.
WITH
-- include: comment_votes
, rules AS (
  SELECT * FROM (VALUES ('my',0),('subscribe',1),('link',2),('please',3),('song',4),('check_out',5),
                        ('short',6),('person',7),('polarity',8),('subjectivity',9)) r(rule, j)
)
, ind AS (SELECT rule, j, v FROM rules, (VALUES (0), (1)) x(v))
, hits AS (
  SELECT a.rule AS rule_a, a.v AS vote_a, b.rule AS rule_b, b.v AS vote_b, count(*) AS k
  FROM comment_votes c, ind a, ind b
  WHERE c.votes[a.j + 1] = a.v AND c.votes[b.j + 1] = b.v GROUP BY ALL
)
SELECT a.rule AS rule_a, a.v AS vote_a, b.rule AS rule_b, b.v AS vote_b,
  coalesce(h.k, 0) / (SELECT count(*) FROM comment_votes) AS rate
FROM ind a CROSS JOIN ind b
LEFT JOIN hits h ON h.rule_a = a.rule AND h.vote_a = a.v AND h.rule_b = b.rule AND h.vote_b = b.v
