-- Comments on which the link rule voted spam.
WITH
-- include: comment_votes
SELECT comment_id, text, label FROM comment_votes WHERE votes[3] = 1
