-- Lower-cased runs of two or more letters, digits or '_' of clean comments with text.
, comment_tokens AS MATERIALIZED (
  SELECT comment_id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}') AS toks
  FROM clean_comments WHERE text IS NOT NULL
)
