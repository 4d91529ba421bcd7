-- Candidate author and same-author history count per distinct interaction row.
WITH _ AS (SELECT 1)
-- include: book_overlap
SELECT user_idx, book_idx, author, n_same FROM book_overlap
