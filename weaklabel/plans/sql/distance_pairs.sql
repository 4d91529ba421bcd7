-- Cosine and Jaccard distances of character counts between the test and training rows of ``split``.
, counted AS (
  SELECT row_no, label, test,
    list_transform(string_split('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789/'' ', ''),
                   lambda c: (length(text) - length(replace(text, c, '')))::DOUBLE) AS v
  FROM split
)
, vec AS (
  SELECT *, sqrt(list_inner_product(v, v)) AS norm,
    list_sum(list_transform(range(1, 66), lambda i: CASE WHEN v[i] > 0 THEN 1::HUGEINT << (i - 1)::INT ELSE 0 END))::HUGEINT AS chars
  FROM counted
)
, pairs AS (
  SELECT t.row_no AS test_no, t.label AS gold, r.row_no AS train_no, r.label AS train_label,
    1 - list_inner_product(t.v, r.v) / (t.norm * r.norm) AS cosine,
    1 - bit_count(t.chars & r.chars) / bit_count(t.chars | r.chars) AS jaccard
  FROM vec t, vec r WHERE t.test AND NOT r.test
)
, long_pairs AS (
  SELECT test_no, gold, train_no, train_label, 'cosine' AS measure, cosine AS d FROM pairs
  UNION ALL SELECT test_no, gold, train_no, train_label, 'jaccard', jaccard FROM pairs
)
, cells AS (SELECT * FROM (VALUES ('cosine'), ('jaccard')) m(measure), (VALUES (0), (1)) g(gold), (VALUES (0), (1)) p(pred))
