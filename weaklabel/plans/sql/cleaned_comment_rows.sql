-- Comment rows with text cleaned of links and symbols; emptied and NULL texts dropped.
, cleaned_comment_rows AS (
  SELECT * FROM (
    SELECT comment_id, author, posted_at,
      regexp_replace(trim(regexp_replace(
        regexp_replace(text, '(?i)(?:http|ftp|www\.)[^\p{Z}\t\n\x0B\f\r\x1C-\x1F\x85]*', '', 'g'),
        '[^A-Za-z0-9/'' ]', ' ', 'g')), ' {2,}', ' ', 'g') AS text,
      video, label
    FROM comments WHERE text IS NOT NULL)
  WHERE text <> ''
)
