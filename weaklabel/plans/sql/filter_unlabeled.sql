-- Comments with at least one vote, with their majority probabilities.
WITH
-- include: majority_labels
SELECT comment_id, votes, probs FROM majority_probs WHERE list_max(votes) >= 0
