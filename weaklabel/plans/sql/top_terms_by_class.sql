-- The 200 most frequent terms of each class.
WITH
-- include: mail_tokens
, c AS (SELECT cls AS class, term, sum(tf)::BIGINT AS n FROM mail_terms GROUP BY ALL)
, r AS (SELECT *, row_number() OVER (PARTITION BY class ORDER BY n DESC, term) AS rank FROM c)
SELECT class, rank::INT AS rank, term, n FROM r WHERE rank <= 200
