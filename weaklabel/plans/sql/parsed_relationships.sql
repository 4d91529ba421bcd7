-- Relationships of well-formed annotations: a row is bad when its JSON is NULL, not an
-- array, invalid, has a non-integer number, or an element lacks an integer field.
, ann AS (SELECT *, row_number() OVER () AS rid FROM image_relations)
, arr AS (
  SELECT rid, json_extract(annotation_json, '$[*]') AS lst FROM ann
  WHERE annotation_json IS NOT NULL AND regexp_matches(annotation_json, '^\s*\[') AND json_valid(annotation_json)
    AND json_type(annotation_json) = 'ARRAY' AND NOT regexp_matches(annotation_json, '[0-9][.eE]')
)
, elems AS (SELECT rid, unnest(range(len(lst))) AS rel_idx, unnest(lst) AS e FROM arr)
, checked AS (
  SELECT *, coalesce(
    json_type(e, '$.predicate') IN ('BIGINT', 'UBIGINT')
    AND json_type(e, '$.subject.category') IN ('BIGINT', 'UBIGINT')
    AND json_type(e, '$.object.category') IN ('BIGINT', 'UBIGINT')
    AND json_type(e, '$.subject.bbox') = 'ARRAY' AND json_type(e, '$.object.bbox') = 'ARRAY'
    AND len(list_filter(json_extract(e, '$.subject.bbox[*]'), lambda b: json_type(b) NOT IN ('BIGINT', 'UBIGINT'))) = 0
    AND len(list_filter(json_extract(e, '$.object.bbox[*]'), lambda b: json_type(b) NOT IN ('BIGINT', 'UBIGINT'))) = 0,
    false) AS ok
  FROM elems
)
, good_rids AS (SELECT rid FROM arr WHERE rid NOT IN (SELECT rid FROM checked WHERE NOT ok))
, parsed_relationships AS (
  SELECT a.image_name, a.source_file, c.rel_idx::INT AS rel_idx,
    json_extract(c.e, '$.predicate')::INT AS predicate_id,
    json_extract(c.e, '$.subject.category')::INT AS subject_id,
    json_extract(c.e, '$.object.category')::INT AS object_id,
    json_extract(c.e, '$.subject.bbox')::INT[] AS subject_bbox,
    json_extract(c.e, '$.object.bbox')::INT[] AS object_bbox
  FROM checked c JOIN ann a USING (rid) WHERE c.rid IN (SELECT rid FROM good_rids)
)
