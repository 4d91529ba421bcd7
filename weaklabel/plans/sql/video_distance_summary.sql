-- Per video, mean cosine distances between the character counts of its labelled comments, by pairs.
WITH _ AS (SELECT 1)
-- include: cleaned_comment_rows
, one AS (
  SELECT comment_id, text, label, video FROM (
    SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY posted_at NULLS LAST, text, label, video) AS k
    FROM cleaned_comment_rows WHERE label IN (0, 1))
  WHERE k = 1
)
, vec AS (
  SELECT *, sqrt(list_inner_product(v, v)) AS norm FROM (
    SELECT *, list_transform(string_split('abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789/'' ', ''),
                             lambda c: (length(text) - length(replace(text, c, '')))::DOUBLE) AS v FROM one)
)
, pairs AS (
  SELECT a.video, a.label + b.label AS kind, 1 - list_inner_product(a.v, b.v) / (a.norm * b.norm) AS d
  FROM vec a JOIN vec b ON a.video = b.video AND a.comment_id < b.comment_id
)
, means AS (
  SELECT video, avg(d) FILTER (WHERE kind = 2) AS spam_spam, avg(d) FILTER (WHERE kind = 0) AS ham_ham,
    avg(d) FILTER (WHERE kind = 1) AS spam_ham
  FROM pairs GROUP BY video
)
SELECT video, count(*) FILTER (WHERE label = 1) AS n_spam, count(*) FILTER (WHERE label = 0) AS n_ham,
  round(any_value(spam_spam), 6) AS spam_spam, round(any_value(ham_ham), 6) AS ham_ham, round(any_value(spam_ham), 6) AS spam_ham
FROM one LEFT JOIN means USING (video) GROUP BY video
