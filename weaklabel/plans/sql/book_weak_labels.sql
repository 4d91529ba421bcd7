-- Interactions on which one class has more votes of the review rules than the other.
WITH _ AS (SELECT 1)
-- include: book_overlap
-- include: review_votes
, counted AS (
  SELECT *, len(list_filter(votes, lambda x: x = 1)) AS liked, len(list_filter(votes, lambda x: x = 0)) AS not_liked FROM votes
)
SELECT user_idx, book_idx, votes, (liked > not_liked)::INT AS weak_label, label AS rating FROM counted WHERE liked <> not_liked
