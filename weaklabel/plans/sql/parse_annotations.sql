-- One row per relationship of every well-formed annotation.
WITH _ AS (SELECT 1)
-- include: parsed_relationships
SELECT * FROM parsed_relationships
