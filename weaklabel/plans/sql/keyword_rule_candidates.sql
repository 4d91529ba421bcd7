-- Terms of comments with the classes of the comments that hold them.
WITH
-- include: comment_votes
-- include: comment_tokens
, terms AS (
  SELECT DISTINCT comment_id, unnest(toks || list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1])) AS term
  FROM comment_tokens
)
, counted AS (
  SELECT term, count(*) AS n, count(*) FILTER (WHERE label = 1) AS n_spam, count(*) FILTER (WHERE label = 0) AS n_ham,
    count(*) FILTER (WHERE list_max(votes) < 0) AS n_new
  FROM terms JOIN comment_votes USING (comment_id) GROUP BY term
)
SELECT *, CASE WHEN n_spam > n_ham THEN 1 WHEN n_ham > n_spam THEN 0 END AS vote,
  greatest(n_spam, n_ham) / nullif(n_spam + n_ham, 0) AS accuracy
FROM counted
