-- sizes and finite foreground intensities of every dataset's valid labelled cases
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
l AS (SELECT * FROM v WHERE seg IS NOT NULL),
s AS (
  SELECT dataset_id, count(*) AS cases, [quantile_cont(shape[2]::DOUBLE, 0.5), quantile_cont(shape[3]::DOUBLE, 0.5), quantile_cont(shape[4]::DOUBLE, 0.5)] AS median_shape,
         unnest(range(any_value(n_channels)))::INT AS channel
  FROM l GROUP BY dataset_id
), e AS (
  SELECT dataset_id, len(seg) AS n, unnest(image)::DOUBLE AS p, unnest(range(len(image))) AS i, seg FROM l
), fg AS (
  SELECT dataset_id, (i // n)::INT AS channel, p FROM e WHERE seg[i % n + 1] <> 0 AND isfinite(p)
), t AS (
  SELECT dataset_id, channel, count(*) AS voxels, avg(p) AS mean, stddev_pop(p) AS std, min(p) AS min, quantile_cont(p, 0.005) AS p005,
         quantile_cont(p, 0.5) AS median, quantile_cont(p, 0.995) AS p995, max(p) AS max
  FROM fg GROUP BY ALL
)
SELECT dataset_id, channel, cases, median_shape, coalesce(voxels, 0) AS voxels, mean, std, min, p005, median, p995, max
FROM s LEFT JOIN t USING (dataset_id, channel)
