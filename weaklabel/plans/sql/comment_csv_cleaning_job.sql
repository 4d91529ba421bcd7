-- Cleaned comment rows as written to CSV.
WITH _ AS (SELECT 1)
-- include: cleaned_comment_rows
SELECT * FROM cleaned_comment_rows
