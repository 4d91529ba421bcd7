-- Slice membership of a text and its polarity score (NULL text is in no slice).
, comment_slices AS (
  SELECT s.*,
    coalesce(text IS NOT NULL AND regexp_matches(text, '[\p{L}\p{N}_]\.ly'), false) AS short_link,
    coalesce(contains(lower(text), 'subscribe'), false) AS subscribe,
    coalesce(contains(lower(text), 'please') OR contains(lower(text), 'plz'), false) AS please,
    coalesce(regexp_matches(text, '(?i)check.*out'), false) AS check_out,
    coalesce(len(regexp_extract_all(text, '[^\p{Z}\t\n\x0B\f\r\x1C-\x1F\x85]+')) < 5, false) AS short,
    coalesce(text IS NOT NULL AND coalesce(pol, 0) > 0.9, false) AS polarity_slice
  FROM slice_input s
)
