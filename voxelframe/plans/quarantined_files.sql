-- dataset folder files the catalog leaves out, with the reason
WITH f AS (
  SELECT path, regexp_extract(path, '([^/]+)/[^/]+$', 1) AS folder, regexp_extract(path, '([^/]+)$', 1) AS file, content
  FROM dataset_files
)
SELECT * FROM (
SELECT path,
  CASE WHEN NOT json_valid(content) OR CASE WHEN json_valid(content) THEN json_type(content) END <> 'OBJECT' THEN 'unparsable_json'
       WHEN NOT regexp_matches(folder, '^Dataset[0-9]{3}_.+$') THEN 'not_a_dataset_folder'
       WHEN file = 'dataset.json'
            AND NOT (coalesce(CASE WHEN json_valid(content) THEN json_type(content, '$.channel_names') END = 'OBJECT', false)
                     AND coalesce(CASE WHEN json_valid(content) THEN json_type(content, '$.labels') END = 'OBJECT', false))
       THEN 'missing_channel_names_or_labels' END AS reason
FROM f
) q WHERE reason IS NOT NULL
