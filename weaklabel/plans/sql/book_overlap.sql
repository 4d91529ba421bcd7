-- Books with exactly one distinct non-NULL author; per distinct interaction row, the
-- candidate's author and the distinct history books sharing it.
, book_authors AS (
  SELECT book_idx, min(first_author) AS author FROM books WHERE first_author IS NOT NULL
  GROUP BY book_idx HAVING count(DISTINCT first_author) = 1
)
, inter AS (SELECT *, row_number() OVER () AS rid FROM (SELECT DISTINCT * FROM interactions))
, cand AS (SELECT i.*, a.author FROM inter i LEFT JOIN book_authors a USING (book_idx))
, hist AS (SELECT DISTINCT rid, h FROM (SELECT rid, unnest(book_idxs) AS h FROM inter))
, same AS (
  SELECT c.rid, count(*) AS n FROM cand c JOIN hist USING (rid)
  JOIN book_authors b ON b.book_idx = hist.h AND b.author = c.author GROUP BY c.rid
)
, book_overlap AS (
  SELECT c.*, (CASE WHEN c.author IS NULL THEN NULL ELSE coalesce(s.n, 0) END)::INT AS n_same
  FROM cand c LEFT JOIN same s USING (rid)
)
