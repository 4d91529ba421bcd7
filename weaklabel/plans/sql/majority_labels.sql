-- include: comment_votes
, majority_labels AS (
  SELECT comment_id, text, author, video, label,
    len(list_filter(votes, lambda v: v = 1))::INT AS n_spam,
    len(list_filter(votes, lambda v: v = 0))::INT AS n_ham,
    votes
  FROM comment_votes
)
, majority_probs AS MATERIALIZED (
  SELECT *,
    CASE WHEN n_spam > n_ham THEN 1 WHEN n_ham > n_spam THEN 0 ELSE -1 END AS weak_label,
    CASE WHEN n_spam > n_ham THEN [0.0, 1.0] WHEN n_ham > n_spam THEN [1.0, 0.0] ELSE [0.5, 0.5] END AS probs
  FROM majority_labels
)
