-- Share of each gold class over comment ids whose rows agree on the label.
WITH ids AS (
  SELECT comment_id, min(label) AS label FROM (SELECT DISTINCT comment_id, label FROM comments)
  GROUP BY comment_id HAVING count(*) = 1
)
SELECT label, count(*)::BIGINT AS n, count(*) / (SELECT count(*) FROM ids) AS share FROM ids GROUP BY label
