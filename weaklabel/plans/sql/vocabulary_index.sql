-- Dense index of the training unigrams.
WITH
-- include: clean_comments
-- include: comment_splits
-- include: comment_tokens
-- include: train_vocabulary
SELECT term, idx FROM train_vocabulary
