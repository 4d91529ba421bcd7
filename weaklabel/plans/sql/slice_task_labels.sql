-- Per clean comment and slice, membership and the masked class target.
WITH
-- include: comment_votes
, slice_input AS (SELECT comment_id, text, label, pol FROM comment_features)
-- include: comment_slices
, long AS (
  SELECT comment_id, label, unnest(['base','short_link','subscribe','please','check_out','short','polarity']) AS slice,
    unnest([true, short_link, subscribe, please, check_out, short, polarity_slice]) AS inside
  FROM comment_slices
)
SELECT comment_id, slice, inside::INT AS in_slice, (CASE WHEN inside THEN label ELSE -1 END)::INT AS class_target FROM long
