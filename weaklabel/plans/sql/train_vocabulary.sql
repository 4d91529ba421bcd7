-- Dense index of the unigrams of training comments in binary term order.
, train_vocabulary AS (
  SELECT term, (row_number() OVER (ORDER BY term) - 1)::INT AS idx
  FROM (SELECT DISTINCT unnest(t.toks) AS term FROM comment_tokens t
        JOIN comment_splits s USING (comment_id) WHERE s.split = 'train')
)
