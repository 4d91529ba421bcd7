-- Per video: distinct clean comments and those with a spam or ham majority of the ten rules.
WITH
-- include: comment_votes
, c AS (SELECT video, len(list_filter(votes, lambda v: v = 1)) AS ns, len(list_filter(votes, lambda v: v = 0)) AS nh
        FROM comment_votes)
SELECT video, count(*)::BIGINT AS n_comments, count(*) FILTER (WHERE ns > nh)::BIGINT AS n_spam,
  count(*) FILTER (WHERE nh > ns)::BIGINT AS n_ham,
  (count(*) FILTER (WHERE ns > nh) / count(*))::DOUBLE AS spam_share
FROM c GROUP BY video
