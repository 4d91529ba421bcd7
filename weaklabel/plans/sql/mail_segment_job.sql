-- Each mail line as its kept tokens joined by one space, with its class.
WITH
-- include: mail_tokens
SELECT m.line_id, m.source_file,
  CASE m.source_file WHEN 'ham_mail.utf8' THEN 1 WHEN 'spam_mail.utf8' THEN 0 END AS class,
  coalesce((SELECT string_agg(token, ' ' ORDER BY cidx, tidx) FROM mail_kept k WHERE k.line_id = m.line_id), '') AS tokens
FROM mail_lines m
