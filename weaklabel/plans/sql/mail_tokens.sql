-- Mail lines segmented by greedy longest dictionary match inside Han runs, then filtered
-- to letter-only tokens that are not stop words.  Columns of mail_kept: line_id, ord, token.
mail_chunks AS MATERIALIZED (
  SELECT line_id, i AS cidx, l[i] AS chunk, regexp_matches(l[i], '^\p{Han}') AS is_han
  FROM (SELECT line_id, l, unnest(generate_series(1, len(l))) AS i
        FROM (SELECT line_id, regexp_extract_all(text, '\p{Han}+|[^\p{Z}\t\n\x0B\f\r\x1C-\x1F\x85\p{Han}]+') AS l
              FROM mail_lines))
)
, seg_words AS (SELECT DISTINCT word FROM segment_dictionary WHERE length(word) >= 2)
, seg_cands AS MATERIALIZED (
  SELECT c.line_id, c.cidx, c.o, max(c.n) AS l
  FROM (SELECT line_id, cidx, o, n, substr(chunk, o + 1, n) AS piece
        FROM (SELECT line_id, cidx, chunk, unnest(generate_series(0, length(chunk) - 1)) AS o FROM mail_chunks WHERE is_han),
          (SELECT DISTINCT length(word) AS n FROM seg_words)) c
  JOIN seg_words w ON w.word = c.piece AND length(w.word) = c.n
  GROUP BY ALL
)
, seg_walk AS MATERIALIZED (
  WITH RECURSIVE walk(line_id, cidx, chunk, o, tidx) AS (
    SELECT line_id, cidx, chunk, 0, 0 FROM mail_chunks WHERE is_han
    UNION ALL
    SELECT w.line_id, w.cidx, w.chunk, w.o + coalesce(s.l, 1), w.tidx + 1
    FROM walk w LEFT JOIN seg_cands s ON s.line_id = w.line_id AND s.cidx = w.cidx AND s.o = w.o
    WHERE w.o + coalesce(s.l, 1) < length(w.chunk)
  )
  SELECT w.line_id, w.cidx, w.tidx, substr(w.chunk, w.o + 1, coalesce(s.l, 1)) AS token
  FROM walk w LEFT JOIN seg_cands s ON s.line_id = w.line_id AND s.cidx = w.cidx AND s.o = w.o
)
, mail_all_tokens AS MATERIALIZED (
  SELECT line_id, cidx, tidx, token FROM seg_walk
  UNION ALL SELECT line_id, cidx, 0, chunk FROM mail_chunks WHERE NOT is_han
)
, stop_clean AS (
  SELECT DISTINCT regexp_replace(word, '^[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x85]+|[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x85]+$', '', 'g') AS word
  FROM stop_words
)
, mail_kept AS MATERIALIZED (
  SELECT line_id, cidx, tidx, token FROM mail_all_tokens
  WHERE regexp_matches(token, '^\p{L}+$') AND token NOT IN (SELECT word FROM stop_clean WHERE word <> '')
)
, mail_terms AS MATERIALIZED (
  SELECT m.line_id, CASE m.source_file WHEN 'ham_mail.utf8' THEN 1 WHEN 'spam_mail.utf8' THEN 0 END AS cls,
    ('0x' || substr(md5('split:' || m.line_id::VARCHAR), 1, 8))::BIGINT < 0.1 * 4294967296 AS is_test,
    k.token AS term, count(*) AS tf
  FROM mail_lines m JOIN mail_kept k USING (line_id) GROUP BY ALL
)
, mail_docs AS (
  SELECT line_id, CASE source_file WHEN 'ham_mail.utf8' THEN 1 WHEN 'spam_mail.utf8' THEN 0 END AS cls,
    ('0x' || substr(md5('split:' || line_id::VARCHAR), 1, 8))::BIGINT < 0.1 * 4294967296 AS is_test
  FROM mail_lines
)
