-- Terms whose total count over all mail lines exceeds five.
WITH
-- include: mail_tokens
SELECT term, sum(tf)::BIGINT AS n, count(*)::BIGINT AS n_lines FROM mail_terms GROUP BY term HAVING sum(tf) > 5
