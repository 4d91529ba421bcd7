-- Share of comments by number of non-abstaining votes, 0 to 10.
WITH
-- include: comment_votes
, c AS (SELECT len(list_filter(votes, lambda v: v >= 0))::INT AS n_votes FROM comment_votes)
, g AS (SELECT range::INT AS n_votes FROM range(0, 11))
SELECT g.n_votes, count(c.n_votes)::BIGINT AS n, count(c.n_votes) / (SELECT count(*) FROM c) AS share
FROM g LEFT JOIN c USING (n_votes) GROUP BY g.n_votes
