-- Train, dev, valid and test splits of the clean comments.
WITH
-- include: clean_comments
-- include: comment_splits
SELECT * FROM comment_splits
