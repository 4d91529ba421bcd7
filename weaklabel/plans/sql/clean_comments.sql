-- One row per comment_id whose rows are all equal (exact repeats count once).
clean_comments AS MATERIALIZED (
  SELECT d.* FROM (SELECT DISTINCT * FROM comments) d
  WHERE d.comment_id IN (
    SELECT comment_id FROM (SELECT DISTINCT * FROM comments) GROUP BY comment_id HAVING count(*) = 1)
)
