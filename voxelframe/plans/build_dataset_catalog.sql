-- one row per dataset, plans file and configuration
WITH f AS (
  SELECT regexp_extract(path, '([^/]+)/[^/]+$', 1) AS folder, regexp_extract(path, '([^/]+)$', 1) AS file, content
  FROM dataset_files
), d AS (
  SELECT CAST(substr(folder, 8, 3) AS INTEGER) AS dataset_id, folder AS dataset_name,
         CAST(len(json_keys(content -> '$.channel_names')) AS INTEGER) AS n_channels, content -> '$.labels' AS labels
  FROM f WHERE regexp_matches(folder, '^Dataset[0-9]{3}_.+$') AND file = 'dataset.json' AND json_valid(content)
    AND CASE WHEN json_valid(content) THEN json_type(content, '$.channel_names') END = 'OBJECT' AND CASE WHEN json_valid(content) THEN json_type(content, '$.labels') END = 'OBJECT'
), dl AS (
  SELECT dataset_id, dataset_name, n_channels,
         CAST(len(list_filter(json_keys(labels), lambda k: json_type(labels -> ('$."' || k || '"')) = 'ARRAY'
              OR coalesce(TRY_CAST(labels -> ('$."' || k || '"') AS INTEGER) <> 0, true))) AS INTEGER) AS n_classes,
         len(list_filter(json_keys(labels), lambda k: json_type(labels -> ('$."' || k || '"')) = 'ARRAY')) > 0 AS has_regions
  FROM d
), p AS (
  SELECT folder AS dataset_name, regexp_replace(file, '\.json$', '') AS plans_name, k AS configuration,
         TRY_CAST(content -> ('$.configurations."' || k || '".patch_size') AS INTEGER[]) AS patch_size
  FROM (SELECT * FROM f WHERE regexp_matches(folder, '^Dataset[0-9]{3}_.+$') AND file <> 'dataset.json'
          AND json_valid(content) AND CASE WHEN json_valid(content) THEN json_type(content) END = 'OBJECT'
          AND CASE WHEN json_valid(content) THEN json_type(content, '$.configurations') END = 'OBJECT') AS pf,
       unnest(json_keys(content -> '$.configurations')) AS u(k)
)
SELECT dl.dataset_id, dl.dataset_name, p.plans_name, p.configuration, p.patch_size, dl.n_channels, dl.n_classes, dl.has_regions
FROM dl JOIN p USING (dataset_name)
