-- Labelled cleaned comments, one per id, numbered by id.
, one AS (
  SELECT comment_id, text, label FROM (
    SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY posted_at NULLS LAST, text, label) AS k
    FROM cleaned_comment_rows WHERE label IN (0, 1) AND comment_id IS NOT NULL)
  WHERE k = 1
)
, num AS (SELECT row_number() OVER (ORDER BY comment_id) AS row_no, * FROM one)
