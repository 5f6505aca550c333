-- problems of each launch request, as codes in a fixed order
WITH f AS (
  SELECT regexp_extract(path, '([^/]+)/[^/]+$', 1) AS folder, regexp_extract(path, '([^/]+)$', 1) AS file, content
  FROM dataset_files
), cat AS (
  SELECT folder AS dataset_name, CAST(substr(folder, 8, 3) AS INTEGER) AS dataset_id
  FROM f WHERE regexp_matches(folder, '^Dataset[0-9]{3}_.+$') AND file = 'dataset.json' AND json_valid(content)
    AND CASE WHEN json_valid(content) THEN json_type(content, '$.channel_names') END = 'OBJECT' AND CASE WHEN json_valid(content) THEN json_type(content, '$.labels') END = 'OBJECT'
), ids AS (SELECT dataset_id, min(dataset_name) AS dataset_name FROM cat GROUP BY dataset_id),
cfg AS (
  SELECT folder AS dataset_name, regexp_replace(file, '\.json$', '') AS plans, k AS configuration
  FROM (SELECT * FROM f WHERE regexp_matches(folder, '^Dataset[0-9]{3}_.+$') AND file <> 'dataset.json'
          AND json_valid(content) AND CASE WHEN json_valid(content) THEN json_type(content) END = 'OBJECT'
          AND CASE WHEN json_valid(content) THEN json_type(content, '$.configurations') END = 'OBJECT') AS pf,
       unnest(json_keys(content -> '$.configurations')) AS u(k)
),
r AS (
  SELECT runs.*,
         coalesce(CASE WHEN starts_with(dataset_ref, 'Dataset') THEN (SELECT dataset_name FROM cat WHERE dataset_name = dataset_ref)
                       WHEN regexp_matches(regexp_replace(dataset_ref, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
                       THEN (SELECT dataset_name FROM ids WHERE dataset_id = TRY_CAST(regexp_replace(dataset_ref, '^\s+|\s+$', '', 'g') AS INTEGER))
                  END, NULL) AS resolved,
         regexp_replace(fold, '^\s+|\s+$', '', 'g') AS f
  FROM runs
),
p AS (
  SELECT run_id, list_filter([
    CASE WHEN resolved IS NULL THEN 'bad_dataset' END,
    CASE WHEN fold IS NULL OR NOT (f = 'all' OR (regexp_matches(f, '^[0-9]+$') AND TRY_CAST(f AS INTEGER) BETWEEN 0 AND 4)) THEN 'bad_fold' END,
    CASE WHEN resolved IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cfg WHERE cfg.dataset_name = r.resolved AND cfg.plans = r.plans
                                                   AND cfg.configuration = r.configuration) THEN 'bad_configuration' END,
    CASE WHEN continue_training AND pretrained_tag IS NOT NULL THEN 'continue_with_pretrained' END,
    CASE WHEN continue_training AND validation_only THEN 'continue_with_validate' END], lambda c: c IS NOT NULL) AS problems
  FROM r
)
SELECT run_id, problems FROM p WHERE len(problems) > 0
