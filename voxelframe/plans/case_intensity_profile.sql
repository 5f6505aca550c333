-- intensity statistics per valid case and channel over non-NaN values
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
ch AS (
  SELECT case_id, CAST(c.ch AS INTEGER) AS channel,
         image[c.ch * (shape[2] * shape[3] * shape[4]) + 1 : (c.ch + 1) * (shape[2] * shape[3] * shape[4])] AS vals
  FROM v, range(shape[1]) AS c(ch)
),
e AS (SELECT case_id, channel, unnest(vals) AS p FROM ch)
SELECT case_id, channel,
       avg(p::DOUBLE) FILTER (WHERE isfinite(p) OR isinf(p)) AS mean,
       stddev_pop(p::DOUBLE) FILTER (WHERE isfinite(p) OR isinf(p)) AS std,
       min(p::DOUBLE) FILTER (WHERE isfinite(p) OR isinf(p)) AS min,
       max(p::DOUBLE) FILTER (WHERE isfinite(p) OR isinf(p)) AS max,
       count(*) FILTER (WHERE NOT isfinite(p) AND NOT isinf(p)) AS nan_values
FROM e GROUP BY ALL
