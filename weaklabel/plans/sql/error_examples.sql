-- Gold spam comments with majority spam probability below one half.
WITH
-- include: majority_labels
SELECT comment_id, text, probs[2] AS p_spam FROM majority_probs WHERE label = 1 AND probs[2] < 0.5
