-- Slice membership of every comment row.
WITH _ AS (SELECT 1)
-- include: text_sentiment
, slice_input AS (SELECT c.comment_id, c.text, t.polarity AS pol FROM comments c LEFT JOIN text_sentiment t USING (text))
-- include: comment_slices
SELECT comment_id, short_link, subscribe, please, check_out, short, polarity_slice AS polarity FROM comment_slices
