-- include: clean_comments
-- Lexicon sentiment per clean comment: mean non-NULL value over lower-cased tokens.
, comment_sentiment AS (
  SELECT t.comment_id, round(avg(l.polarity), 12) AS polarity, round(avg(l.subjectivity), 12) AS subjectivity
  FROM (SELECT comment_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_'']+')) AS tok
        FROM clean_comments WHERE text IS NOT NULL) t
  JOIN lexicon l ON l.word = t.tok
  GROUP BY t.comment_id
)
-- Comments where a listed name occurs, not inside a longer word: candidates share the
-- name's first letter/digit run as a whole run, then a regex confirms the match.
, person_hits AS MATERIALIZED (
  SELECT DISTINCT r.comment_id
  FROM (SELECT comment_id, text, unnest(regexp_extract_all(text, '[\p{L}\p{N}]+')) AS run
        FROM clean_comments WHERE text IS NOT NULL) r
  JOIN (SELECT name, regexp_extract(name, '^[\p{L}\p{N}]+') AS run FROM person_names) p ON p.run = r.run
  WHERE regexp_matches(r.text, '(^|[^\p{L}\p{N}])' || regexp_escape(p.name) || '($|[^\p{L}\p{N}])')
)
, comment_features AS MATERIALIZED (
  SELECT c.*, lower(c.text) AS t,
    len(regexp_extract_all(c.text, '[^\p{Z}\t\n\x0B\f\r\x1C-\x1F\x85]+')) AS n_words,
    coalesce(s.polarity, 0) AS pol, coalesce(s.subjectivity, 0) AS subj,
    h.comment_id IS NOT NULL AS has_person
  FROM clean_comments c LEFT JOIN comment_sentiment s USING (comment_id)
  LEFT JOIN person_hits h USING (comment_id)
)
, comment_votes AS MATERIALIZED (
  SELECT comment_id, author, posted_at, text, video, label,
    CASE WHEN text IS NULL THEN [-1,-1,-1,-1,-1,-1,-1,-1,-1,-1] ELSE [
      CASE WHEN contains(t, 'my') THEN 1 ELSE -1 END,
      CASE WHEN contains(t, 'subscribe') THEN 1 ELSE -1 END,
      CASE WHEN contains(t, 'http') THEN 1 ELSE -1 END,
      CASE WHEN contains(t, 'please') OR contains(t, 'plz') THEN 1 ELSE -1 END,
      CASE WHEN contains(t, 'song') THEN 0 ELSE -1 END,
      CASE WHEN regexp_matches(text, '(?i)check.*out') THEN 1 ELSE -1 END,
      CASE WHEN n_words < 5 THEN 0 ELSE -1 END,
      CASE WHEN n_words < 20 AND has_person THEN 0 ELSE -1 END,
      CASE WHEN pol > 0.9 THEN 0 ELSE -1 END,
      CASE WHEN subj >= 0.5 THEN 0 ELSE -1 END
    ] END AS votes
  FROM comment_features
)
