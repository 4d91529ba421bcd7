-- Word and punctuation tokens with offsets and lexicon tags.
WITH t AS (
  SELECT comment_id, md5(text) AS text_hash,
    regexp_extract_all(text, '[\p{L}\p{N}_'']+|[^\p{L}\p{N}_''\p{Z}\t\n\x0B\f\r\x1C-\x1F\x85]') AS toks,
    regexp_split_to_array(text, '[\p{L}\p{N}_'']+|[^\p{L}\p{N}_''\p{Z}\t\n\x0B\f\r\x1C-\x1F\x85]') AS gaps
  FROM (SELECT DISTINCT comment_id, text FROM comments WHERE text IS NOT NULL)
)
, s AS (
  SELECT comment_id, text_hash, i - 1 AS idx, toks[i] AS token,
    length(array_to_string(gaps[1:i], '')) + length(array_to_string(toks[1:i - 1], '')) AS start
  FROM (SELECT *, unnest(range(1, len(toks) + 1)) AS i FROM t)
)
SELECT s.comment_id, s.text_hash, s.idx::INT AS idx, s.start::INT AS start, (s.start + length(s.token))::INT AS "end",
  s.token, l.pos
FROM s LEFT JOIN (SELECT word, pos FROM lexicon WHERE pos IS NOT NULL) l ON l.word = lower(s.token)
