-- Bernoulli naive Bayes on training mail lines, accuracy on test lines.
WITH
-- include: mail_tokens
, train_docs AS (SELECT * FROM mail_docs WHERE NOT is_test)
, vocab AS (SELECT term FROM mail_terms WHERE NOT is_test GROUP BY term HAVING sum(tf) > 5)
, nc AS (SELECT cls, count(*) AS n_c FROM train_docs GROUP BY cls)
, p AS (
  SELECT v.term, c.cls,
    ((SELECT count(*) FROM mail_terms t WHERE NOT t.is_test AND t.tf >= 2 AND t.term = v.term AND t.cls = c.cls) + 1.0)
      / (c.n_c + 2.0) AS p
  FROM vocab v, nc c
)
, base AS (
  SELECT c.cls, ln(c.n_c / (SELECT count(*) FROM train_docs)) + (SELECT sum(ln(1 - p.p)) FROM p WHERE p.cls = c.cls) AS b
  FROM nc c
)
, score AS (
  SELECT d.line_id, d.cls,
    (SELECT b FROM base WHERE cls = 1) + coalesce((SELECT sum(ln(p.p) - ln(1 - p.p)) FROM mail_terms t JOIN p ON p.term = t.term
        WHERE t.line_id = d.line_id AND t.tf >= 2 AND p.cls = 1), 0) AS s1,
    (SELECT b FROM base WHERE cls = 0) + coalesce((SELECT sum(ln(p.p) - ln(1 - p.p)) FROM mail_terms t JOIN p ON p.term = t.term
        WHERE t.line_id = d.line_id AND t.tf >= 2 AND p.cls = 0), 0) AS s0
  FROM mail_docs d WHERE d.is_test
)
SELECT (SELECT count(*) FROM train_docs)::BIGINT AS n_train, count(*)::BIGINT AS n_test,
  (SELECT count(*) FROM vocab)::BIGINT AS n_terms,
  count(*) FILTER (WHERE (CASE WHEN s1 >= s0 THEN 1 ELSE 0 END) = cls)::BIGINT AS n_correct,
  count(*) FILTER (WHERE (CASE WHEN s1 >= s0 THEN 1 ELSE 0 END) = cls) / count(*) AS accuracy
FROM score
