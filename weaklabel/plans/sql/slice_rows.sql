-- Comment rows in the short_link slice.
SELECT * FROM comments WHERE coalesce(regexp_matches(text, '[\p{L}\p{N}_]\.ly'), false)
