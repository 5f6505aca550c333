-- invalid case deliveries once per case, with the first failed check
WITH f AS (
  SELECT regexp_extract(path, '([^/]+)/[^/]+$', 1) AS folder, regexp_extract(path, '([^/]+)$', 1) AS file, content
  FROM dataset_files
), d AS (
  SELECT CAST(substr(folder, 8, 3) AS INTEGER) AS dataset_id, folder,
         len(json_keys(content -> '$.channel_names')) AS n_channels, content -> '$.labels' AS labels
  FROM f WHERE regexp_matches(folder, '^Dataset[0-9]{3}_.+$') AND file = 'dataset.json' AND json_valid(content)
    AND CASE WHEN json_valid(content) THEN json_type(content, '$.channel_names') END = 'OBJECT' AND CASE WHEN json_valid(content) THEN json_type(content, '$.labels') END = 'OBJECT'
), lab AS (
  SELECT dataset_id, folder, n_channels,
         list_distinct(flatten(list_transform(json_keys(labels), lambda k:
           CASE WHEN json_type(labels -> ('$."' || k || '"')) = 'ARRAY'
                THEN TRY_CAST(labels -> ('$."' || k || '"') AS INTEGER[])
                ELSE [TRY_CAST(labels -> ('$."' || k || '"') AS INTEGER)] END))) AS declared
  FROM d
), cat AS (SELECT dataset_id, arg_min(n_channels, folder) AS n_channels, arg_min(declared, folder) AS declared
           FROM lab GROUP BY dataset_id),
c AS (SELECT DISTINCT ON (case_id) * FROM cases),
r AS (
  SELECT c.case_id, c.dataset_id,
    CASE WHEN cat.dataset_id IS NULL THEN 'unknown_dataset'
         WHEN c.shape IS NULL OR len(c.shape) <> 4
              OR NOT list_bool_and(list_transform(c.shape, lambda x: coalesce(x > 0, false))) THEN 'bad_shape'
         WHEN c.shape[1] <> cat.n_channels THEN 'channel_mismatch'
         WHEN c.image IS NULL OR len(c.image) <> CAST(c.shape[1] AS BIGINT) * c.shape[2] * c.shape[3] * c.shape[4] THEN 'image_length'
         WHEN c.seg IS NOT NULL AND len(c.seg) <> CAST(c.shape[2] AS BIGINT) * c.shape[3] * c.shape[4] THEN 'seg_length'
         WHEN c.seg IS NOT NULL AND NOT list_bool_and(list_transform(c.seg, lambda s: coalesce(list_contains(cat.declared, s), false)))
              THEN 'undeclared_label' END AS reason
  FROM c LEFT JOIN cat USING (dataset_id)
)
SELECT case_id, dataset_id, reason FROM r WHERE reason IS NOT NULL
