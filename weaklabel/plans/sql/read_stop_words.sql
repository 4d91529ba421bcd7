-- The stop-word list trimmed, without blanks, as a set.
WITH
-- include: mail_tokens
SELECT word FROM stop_clean WHERE word <> ''
