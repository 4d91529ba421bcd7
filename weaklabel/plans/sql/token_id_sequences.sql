-- First 40 hashed token ids per clean comment, padded with 0.
WITH
-- include: clean_comments
-- include: comment_tokens
SELECT comment_id,
  list_resize(list_transform(toks[1:40], lambda x: (1 + ('0x' || substr(md5(x), 1, 8))::BIGINT % 30000)::INT), 40, 0) AS ids
FROM comment_tokens
