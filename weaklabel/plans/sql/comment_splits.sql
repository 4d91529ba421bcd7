-- Clean comments with their split by keyed hash; gold hidden on train.
, comment_splits AS (
  SELECT comment_id, split, author, posted_at, text, video, CASE WHEN split = 'train' THEN NULL ELSE label END AS label
  FROM (SELECT *, CASE WHEN u < 0.64 THEN 'train' WHEN u < 0.76 THEN 'dev' WHEN u < 0.88 THEN 'valid' ELSE 'test' END AS split
        FROM (SELECT *, ('0x' || substr(md5('split:' || comment_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 AS u
              FROM clean_comments))
)
