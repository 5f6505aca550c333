-- cross-entropy plus soft Dice loss of the kept softmax values of each run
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
p AS (SELECT run_id, case_id, arg_max_null(probs, written_at) AS probs FROM predictions GROUP BY ALL),
u AS (
  SELECT p.run_id, v.seg, p.probs, CAST(v.shape[2] AS BIGINT) * v.shape[3] * v.shape[4] AS n,
         len(list_filter(v.declared, lambda l: l <> 0)) AS K
  FROM p JOIN v USING (case_id)
  WHERE v.seg IS NOT NULL AND p.probs IS NOT NULL
),
uk AS (SELECT * FROM u WHERE len(probs) = (K + 1) * n),
vox AS (SELECT run_id, n, K, probs, unnest(seg) AS t, unnest(range(n)) AS v FROM uk),
ce AS (SELECT run_id, sum(-ln(greatest(CAST(probs[t * n + v + 1] AS DOUBLE), 1e-12))) AS ce_sum, count(*) AS voxels
       FROM vox GROUP BY run_id),
pk AS (
  SELECT run_id, k.k AS k, sum(CAST(probs[k.k * n + v + 1] AS DOUBLE)) AS sp,
         sum(CASE WHEN t = k.k THEN CAST(probs[k.k * n + v + 1] AS DOUBLE) ELSE 0 END) AS spg,
         sum(CASE WHEN t = k.k THEN 1 ELSE 0 END) AS sg
  FROM vox, range(1, K + 1) AS k(k) GROUP BY ALL
),
sd AS (SELECT run_id, avg(CASE WHEN sp + sg > 0 THEN 2 * spg / (sp + sg) END) AS soft_dice FROM pk GROUP BY run_id)
SELECT ce.run_id, ce_sum / voxels AS ce, sd.soft_dice, ce_sum / voxels + 1 - sd.soft_dice AS loss, voxels
FROM ce LEFT JOIN sd USING (run_id)
