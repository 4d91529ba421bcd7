-- Sparse unigram-count vectors over the training vocabulary.
WITH
-- include: clean_comments
-- include: comment_splits
-- include: comment_tokens
-- include: train_vocabulary
, tf AS (SELECT comment_id, term, count(*)::INT AS tf FROM (SELECT comment_id, unnest(toks) AS term FROM comment_tokens) GROUP BY ALL)
, hits AS (SELECT comment_id, idx, tf FROM tf JOIN train_vocabulary USING (term))
SELECT t.comment_id,
  coalesce(list(h.idx ORDER BY h.idx) FILTER (WHERE h.idx IS NOT NULL), []::INT[]) AS indices,
  coalesce(list(h.tf ORDER BY h.idx) FILTER (WHERE h.idx IS NOT NULL), []::INT[]) AS counts
FROM comment_tokens t LEFT JOIN hits h USING (comment_id) GROUP BY t.comment_id
