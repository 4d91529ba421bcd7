-- The ten spam-rule votes per de-duplicated comment.
WITH
-- include: comment_votes
SELECT comment_id, label, votes FROM comment_votes
