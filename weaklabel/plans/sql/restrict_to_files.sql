-- Relationships of annotated images whose file is present.
WITH _ AS (SELECT 1)
-- include: parsed_relationships
SELECT image_name, source_file, rel_idx, predicate_id FROM parsed_relationships
WHERE image_name IN (SELECT file_name FROM image_files)
