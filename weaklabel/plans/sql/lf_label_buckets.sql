-- Comments per (gold, vote of the check_out rule).
WITH
-- include: comment_votes
SELECT label AS gold, votes[6] AS vote, count(*)::BIGINT AS n FROM comment_votes GROUP BY 1, 2
