-- Majority probabilities per comment.
WITH
-- include: majority_labels
SELECT comment_id, probs FROM majority_probs
