-- One row per token of each mail line with its index.
WITH
-- include: mail_tokens
SELECT line_id, (row_number() OVER (PARTITION BY line_id ORDER BY cidx, tidx) - 1)::INT AS pos, token
FROM mail_all_tokens
