-- Hard majority labels of the ten spam rules; ties (and no votes) are left out.
WITH
-- include: majority_labels
SELECT comment_id, n_spam, n_ham, weak_label, probs, label AS gold FROM majority_probs WHERE weak_label >= 0
