-- every labelled voxel once per class or region containing its label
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
v AS (
  SELECT c.*, cat.n_channels, cat.declared FROM c JOIN cat USING (dataset_id)
  WHERE len(shape) = 4 AND list_bool_and(list_transform(shape, lambda x: coalesce(x > 0, false)))
    AND shape[1] = n_channels
    AND len(image) = CAST(shape[1] AS BIGINT) * shape[2] * shape[3] * shape[4]
    AND (seg IS NULL OR (len(seg) = CAST(shape[2] AS BIGINT) * shape[3] * shape[4]
         AND list_bool_and(list_transform(seg, lambda s: coalesce(list_contains(declared, s), false)))))
),
ce AS (
  SELECT dataset_id, folder, k.i AS pos, labels -> ('$."' || k.key || '"') AS val
  FROM d, unnest(json_keys(labels)) WITH ORDINALITY AS k(key, i)
),
cfg AS (
  SELECT *, row_number() OVER (PARTITION BY dataset_id, folder ORDER BY pos) AS class_id
  FROM ce WHERE NOT (json_type(val) <> 'ARRAY' AND coalesce(TRY_CAST(val AS INTEGER) = 0, false))
),
cls AS (
  SELECT dataset_id, CAST(class_id AS INTEGER) AS class_id,
         unnest(CASE WHEN json_type(val) = 'ARRAY' THEN TRY_CAST(val AS INTEGER[]) ELSE [TRY_CAST(val AS INTEGER)] END) AS label
  FROM cfg WHERE folder = (SELECT min(d2.folder) FROM d d2 WHERE d2.dataset_id = cfg.dataset_id)
),
e AS (SELECT case_id, dataset_id, shape[3] AS Y, shape[4] AS X, unnest(seg) AS label, unnest(range(len(seg))) AS pos
      FROM v WHERE seg IS NOT NULL)
SELECT e.case_id, CAST(pos // (Y * X) AS INTEGER) AS z, CAST((pos % (Y * X)) // X AS INTEGER) AS y,
       CAST(pos % X AS INTEGER) AS x, cls.class_id, e.label
FROM e JOIN cls USING (dataset_id, label)
