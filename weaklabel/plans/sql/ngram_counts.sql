-- Unigram and bigram counts per clean comment.
WITH
-- include: clean_comments
-- include: comment_tokens
SELECT comment_id, term, count(*)::INT AS tf
FROM (SELECT comment_id, unnest(toks || list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1])) AS term
      FROM comment_tokens)
GROUP BY comment_id, term
