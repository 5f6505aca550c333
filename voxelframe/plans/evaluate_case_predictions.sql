-- Dice per run, case and class; per-class means over cases; the overall mean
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
  SELECT dataset_id, folder, k.key AS name, k.i AS pos, labels -> ('$."' || k.key || '"') AS val
  FROM d, unnest(json_keys(labels)) WITH ORDINALITY AS k(key, i)
),
cfg AS (
  SELECT *, row_number() OVER (PARTITION BY dataset_id, folder ORDER BY pos) AS class_id
  FROM ce WHERE NOT (json_type(val) <> 'ARRAY' AND coalesce(TRY_CAST(val AS INTEGER) = 0, false))
),
cls AS (
  SELECT dataset_id, CAST(class_id AS INTEGER) AS class_id,
         CASE WHEN json_type(val) = 'ARRAY' THEN TRY_CAST(val AS INTEGER[]) ELSE [TRY_CAST(val AS INTEGER)] END AS labels
  FROM cfg WHERE folder = (SELECT min(d2.folder) FROM d d2 WHERE d2.dataset_id = cfg.dataset_id)
),
p AS (SELECT run_id, case_id, arg_max(pred, written_at) AS pred FROM predictions GROUP BY ALL),
u AS (
  SELECT p.run_id, v.dataset_id, v.seg, p.pred FROM p JOIN v USING (case_id)
  WHERE v.seg IS NOT NULL AND len(p.pred) = CAST(v.shape[2] AS BIGINT) * v.shape[3] * v.shape[4]
),
u2 AS (
  SELECT p.run_id, p.case_id, v.dataset_id, v.seg, p.pred FROM p JOIN v USING (case_id)
  WHERE v.seg IS NOT NULL AND len(p.pred) = CAST(v.shape[2] AS BIGINT) * v.shape[3] * v.shape[4]
),
pairs AS (SELECT run_id, case_id, dataset_id, unnest(seg) AS t, unnest(pred) AS q FROM u2),
pc AS (SELECT run_id, case_id, dataset_id, t, q, count(*) AS n FROM pairs GROUP BY ALL),
cc AS (
  SELECT run_id, case_id, class_id,
         sum(CASE WHEN list_contains(labels, t) AND list_contains(labels, q) THEN n ELSE 0 END) AS tp,
         sum(CASE WHEN list_contains(labels, q) AND NOT list_contains(labels, t) THEN n ELSE 0 END) AS fp,
         sum(CASE WHEN list_contains(labels, t) AND NOT list_contains(labels, q) THEN n ELSE 0 END) AS fn
  FROM pc JOIN cls USING (dataset_id) GROUP BY ALL
),
cd AS (SELECT run_id, case_id, class_id, CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS dice FROM cc)
,
cls_rows AS (SELECT run_id, class_id, avg(dice) AS dice, count(dice) AS n_cases FROM cd GROUP BY ALL)
SELECT run_id, case_id, class_id, dice, CAST(CASE WHEN dice IS NULL THEN 0 ELSE 1 END AS BIGINT) AS n_cases FROM cd
UNION ALL
SELECT run_id, NULL, class_id, dice, n_cases FROM cls_rows
UNION ALL
SELECT run_id, NULL, NULL, avg(dice), count(dice) FROM cls_rows GROUP BY run_id
