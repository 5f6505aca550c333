-- each run's typed dataset reference resolved against folders with a parsable dataset.json
WITH f AS (
  SELECT regexp_extract(path, '([^/]+)/[^/]+$', 1) AS folder, regexp_extract(path, '([^/]+)$', 1) AS file, content
  FROM dataset_files
), cat AS (
  SELECT folder AS dataset_name, CAST(substr(folder, 8, 3) AS INTEGER) AS dataset_id
  FROM f WHERE regexp_matches(folder, '^Dataset[0-9]{3}_.+$') AND file = 'dataset.json' AND json_valid(content)
    AND CASE WHEN json_valid(content) THEN json_type(content) END = 'OBJECT' AND CASE WHEN json_valid(content) THEN json_type(content, '$.channel_names') END = 'OBJECT'
    AND CASE WHEN json_valid(content) THEN json_type(content, '$.labels') END = 'OBJECT'
), ids AS (SELECT dataset_id, min(dataset_name) AS dataset_name FROM cat GROUP BY dataset_id),
r AS (
  SELECT run_id, dataset_ref,
         CASE WHEN starts_with(dataset_ref, 'Dataset') THEN dataset_ref END AS by_name,
         CASE WHEN NOT starts_with(dataset_ref, 'Dataset')
                   AND regexp_matches(regexp_replace(dataset_ref, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
              THEN TRY_CAST(regexp_replace(dataset_ref, '^\s+|\s+$', '', 'g') AS INTEGER) END AS by_id
  FROM runs
)
SELECT r.run_id, r.dataset_ref, coalesce(n.dataset_id, i.dataset_id) AS dataset_id,
       coalesce(n.dataset_name, i.dataset_name) AS dataset_name,
       coalesce(n.dataset_id, i.dataset_id) IS NOT NULL AS valid
FROM r LEFT JOIN cat n ON n.dataset_name = r.by_name LEFT JOIN ids i ON i.dataset_id = r.by_id
