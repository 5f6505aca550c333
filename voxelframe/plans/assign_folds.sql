-- training and validation cases of every valid run; the group of a case is a hash of its id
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
), cat AS (SELECT dataset_id, arg_min(n_channels, folder) AS n_channels, arg_min(declared, folder) AS declared,
                  min(folder) AS dataset_name FROM lab GROUP BY dataset_id),
c AS (SELECT DISTINCT ON (case_id) * FROM cases),
v AS (
  SELECT c.* FROM c JOIN cat USING (dataset_id)
  WHERE len(shape) = 4 AND list_bool_and(list_transform(shape, lambda x: coalesce(x > 0, false)))
    AND shape[1] = n_channels AND len(image) = CAST(shape[1] AS BIGINT) * shape[2] * shape[3] * shape[4]
    AND seg IS NOT NULL AND len(seg) = CAST(shape[2] AS BIGINT) * shape[3] * shape[4]
    AND list_bool_and(list_transform(seg, lambda s: coalesce(list_contains(declared, s), false)))
),
r AS (
  SELECT run_id, regexp_replace(fold, '^\s+|\s+$', '', 'g') AS fold,
         CASE WHEN starts_with(dataset_ref, 'Dataset') THEN (SELECT min(dataset_id) FROM lab WHERE folder = dataset_ref)
              WHEN regexp_matches(regexp_replace(dataset_ref, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
              THEN (SELECT dataset_id FROM cat WHERE cat.dataset_id = TRY_CAST(regexp_replace(dataset_ref, '^\s+|\s+$', '', 'g') AS INTEGER))
         END AS dataset_id
  FROM runs
),
ok AS (SELECT * FROM r WHERE dataset_id IS NOT NULL AND (fold = 'all' OR (regexp_matches(fold, '^[0-9]+$') AND TRY_CAST(fold AS INTEGER) BETWEEN 0 AND 4))),
g AS (SELECT case_id, dataset_id, CAST(('0x' || substr(md5('fold:' || case_id), 1, 8))::BIGINT % 5 AS INTEGER) AS grp FROM v)
SELECT ok.run_id, g.case_id, s.split
FROM ok JOIN g USING (dataset_id),
     unnest(CASE WHEN ok.fold = 'all' THEN ['train', 'val']
                 WHEN g.grp = TRY_CAST(ok.fold AS INTEGER) THEN ['val'] ELSE ['train'] END) AS s(split)
