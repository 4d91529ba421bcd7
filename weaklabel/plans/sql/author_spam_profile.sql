-- Per author: comments, majority-spam comments, gold spam comments and distinct videos.
WITH
-- include: majority_labels
SELECT author, count(*)::BIGINT AS n_comments, count(*) FILTER (WHERE n_spam > n_ham)::BIGINT AS n_weak_spam,
  count(*) FILTER (WHERE label = 1)::BIGINT AS n_gold_spam, count(DISTINCT video)::BIGINT AS n_videos
FROM majority_labels WHERE author IS NOT NULL GROUP BY author
