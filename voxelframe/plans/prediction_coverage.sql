-- usable current predictions per run against the valid labelled cases of its dataset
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
ids AS (SELECT dataset_id FROM cat),
r AS (
  SELECT run_id,
         CASE WHEN starts_with(dataset_ref, 'Dataset') THEN (SELECT min(dataset_id) FROM lab WHERE folder = dataset_ref)
              WHEN regexp_matches(regexp_replace(dataset_ref, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
              THEN (SELECT dataset_id FROM ids WHERE ids.dataset_id = TRY_CAST(regexp_replace(dataset_ref, '^\s+|\s+$', '', 'g') AS INTEGER))
         END AS dataset_id
  FROM runs
),
lv AS (SELECT case_id, dataset_id, CAST(shape[2] AS BIGINT) * shape[3] * shape[4] AS n FROM v WHERE seg IS NOT NULL),
p AS (SELECT run_id, case_id, arg_max(pred, written_at) AS pred FROM predictions GROUP BY ALL),
j AS (
  SELECT p.run_id, r.dataset_id, coalesce(lv.dataset_id = r.dataset_id AND len(p.pred) = lv.n, false) AS ok
  FROM p JOIN r USING (run_id) LEFT JOIN lv USING (case_id) WHERE r.dataset_id IS NOT NULL
),
g AS (SELECT run_id, dataset_id, count(*) FILTER (WHERE ok) AS predicted, count(*) FILTER (WHERE NOT ok) AS unusable FROM j GROUP BY ALL),
t AS (SELECT dataset_id, count(*) AS dataset_cases FROM lv GROUP BY ALL)
SELECT g.run_id, g.dataset_id, g.predicted, g.unusable, coalesce(t.dataset_cases, 0) AS dataset_cases,
       CASE WHEN coalesce(t.dataset_cases, 0) > 0 THEN g.predicted / t.dataset_cases END AS coverage
FROM g LEFT JOIN t USING (dataset_id)
