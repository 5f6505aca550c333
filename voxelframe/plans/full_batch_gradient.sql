-- clipped mean cross-entropy gradient of each saved per-voxel softmax model over its dataset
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
r AS (
  SELECT run_id,
         CASE WHEN starts_with(dataset_ref, 'Dataset') THEN (SELECT min(dataset_id) FROM lab WHERE folder = dataset_ref)
              WHEN regexp_matches(regexp_replace(dataset_ref, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
              THEN (SELECT dataset_id FROM cat WHERE cat.dataset_id = TRY_CAST(regexp_replace(dataset_ref, '^\s+|\s+$', '', 'g') AS INTEGER))
         END AS dataset_id
  FROM runs
),
ms AS (SELECT DISTINCT ON (run_id, tag, param_id) * FROM model_state),
mw AS (SELECT run_id, tag, list(weight ORDER BY param_id) AS w FROM ms GROUP BY ALL),
m AS (
  SELECT mw.run_id, mw.tag, mw.w, r.dataset_id, cat.n_channels AS C, len(list_filter(cat.declared, lambda l: l <> 0)) AS K
  FROM mw JOIN r USING (run_id) JOIN cat USING (dataset_id)
),
lv AS (SELECT case_id, dataset_id, image, seg, CAST(shape[2] AS BIGINT) * shape[3] * shape[4] AS n FROM v WHERE seg IS NOT NULL),
vox AS (SELECT case_id, dataset_id, image, n, unnest(seg) AS y, unnest(range(n)) AS pos FROM lv),
feat AS (
  SELECT case_id, dataset_id, y, list_transform(range(C_), lambda c: CAST(image[c * n + pos + 1] AS DOUBLE)) AS x
  FROM (SELECT vox.*, (SELECT min(n_channels) FROM cat WHERE cat.dataset_id = vox.dataset_id) AS C_ FROM vox)
),
ok AS (SELECT * FROM feat WHERE list_bool_and(list_transform(x, lambda q: isfinite(q) OR isinf(q)))),
lg AS (
  SELECT m.run_id, m.tag, m.C, m.K, ok.y, ok.x,
         list_transform(range(m.K + 1), lambda k:
           m.w[k * (m.C + 1) + 1] + list_sum(list_transform(range(m.C), lambda c: m.w[k * (m.C + 1) + c + 2] * ok.x[c + 1])))
           AS logit
  FROM m JOIN ok USING (dataset_id)
  WHERE len(m.w) = (m.C + 1) * (m.K + 1)
),
pr AS (
  SELECT run_id, tag, C, K, y, x,
         list_transform(logit, lambda l: exp(l - list_max(logit))) AS e
  FROM lg
),
pp AS (SELECT run_id, tag, C, K, y, x, list_transform(e, lambda q: q / list_sum(e)) AS p FROM pr),
g AS (
  SELECT run_id, tag, CAST(i AS INTEGER) AS param_id,
         avg((p[(i // (C + 1)) + 1] - CASE WHEN y = i // (C + 1) THEN 1 ELSE 0 END)
             * CASE WHEN i % (C + 1) = 0 THEN 1.0 ELSE x[i % (C + 1)] END) AS g
  FROM pp, range((C + 1) * (K + 1)) AS u(i) GROUP BY ALL
),
gn AS (SELECT run_id, tag, param_id, g, sqrt(sum(g * g) OVER (PARTITION BY run_id, tag)) AS grad_norm FROM g)
SELECT run_id, tag, param_id, g * 0.3 / greatest(grad_norm, 0.3) AS grad, grad_norm FROM gn
