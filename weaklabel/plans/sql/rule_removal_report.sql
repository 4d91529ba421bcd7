-- The majority vote with all spam rules and without each of them, by voting anew.
WITH
-- include: comment_votes
, variants AS (
  SELECT * FROM (VALUES ('none', 0), ('my', 1), ('subscribe', 2), ('link', 3), ('please', 4), ('song', 5), ('check_out', 6),
                        ('short', 7), ('person', 8), ('polarity', 9), ('subjectivity', 10)) v(left_out, j)
)
, voted AS (
  SELECT left_out, comment_id, label,
    len([votes[i] for i in range(1, 11) if i <> j AND votes[i] = 1]) AS spam,
    len([votes[i] for i in range(1, 11) if i <> j AND votes[i] = 0]) AS ham
  FROM comment_votes, variants
)
, classed AS (SELECT *, CASE WHEN spam > ham THEN 1 WHEN ham > spam THEN 0 END AS class FROM voted)
SELECT c.left_out, count(c.class) AS n_labeled, count(*) FILTER (WHERE c.class IS NOT NULL AND c.label IS NOT NULL) AS n_gold,
  count(*) FILTER (WHERE c.class = c.label) AS n_correct,
  count(*) FILTER (WHERE c.class = c.label) / nullif(count(*) FILTER (WHERE c.class IS NOT NULL AND c.label IS NOT NULL), 0) AS accuracy,
  count(*) FILTER (WHERE c.class IS DISTINCT FROM f.class) AS n_changed
FROM classed c JOIN classed f ON f.left_out = 'none' AND f.comment_id = c.comment_id GROUP BY c.left_out
