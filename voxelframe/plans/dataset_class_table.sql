-- foreground classes or regions of each dataset in file order, one row per contained label
WITH f AS (
  SELECT regexp_extract(path, '([^/]+)/[^/]+$', 1) AS folder, regexp_extract(path, '([^/]+)$', 1) AS file, content
  FROM dataset_files
), d AS (
  SELECT CAST(substr(folder, 8, 3) AS INTEGER) AS dataset_id, content -> '$.labels' AS labels
  FROM f WHERE regexp_matches(folder, '^Dataset[0-9]{3}_.+$') AND file = 'dataset.json' AND json_valid(content)
    AND CASE WHEN json_valid(content) THEN json_type(content, '$.channel_names') END = 'OBJECT' AND CASE WHEN json_valid(content) THEN json_type(content, '$.labels') END = 'OBJECT'
), e AS (
  SELECT dataset_id, k.key AS name, k.i AS pos, labels -> ('$."' || k.key || '"') AS v
  FROM d, unnest(json_keys(labels)) WITH ORDINALITY AS k(key, i)
), fg AS (
  SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY pos) AS class_id
  FROM e WHERE NOT (json_type(v) <> 'ARRAY' AND coalesce(TRY_CAST(v AS INTEGER) = 0, false))
)
SELECT dataset_id, CAST(class_id AS INTEGER) AS class_id, name, CAST(l AS INTEGER) AS label
FROM fg, unnest(CASE WHEN json_type(v) = 'ARRAY' THEN TRY_CAST(v AS INTEGER[]) ELSE [TRY_CAST(v AS INTEGER)] END) AS u(l)
