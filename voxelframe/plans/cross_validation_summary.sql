-- mean over folds 0..4 of each fold's best smoothed Dice per dataset, configuration and plans
WITH f AS (
  SELECT regexp_extract(path, '([^/]+)/[^/]+$', 1) AS folder, regexp_extract(path, '([^/]+)$', 1) AS file, content
  FROM dataset_files
), cat AS (
  SELECT folder AS dataset_name, CAST(substr(folder, 8, 3) AS INTEGER) AS dataset_id
  FROM f WHERE regexp_matches(folder, '^Dataset[0-9]{3}_.+$') AND file = 'dataset.json' AND json_valid(content)
    AND CASE WHEN json_valid(content) THEN json_type(content, '$.channel_names') END = 'OBJECT'
    AND CASE WHEN json_valid(content) THEN json_type(content, '$.labels') END = 'OBJECT'
), ids AS (SELECT DISTINCT dataset_id FROM cat),
r AS (
  SELECT run_id, configuration, plans, regexp_replace(fold, '^\s+|\s+$', '', 'g') AS fold,
         CASE WHEN starts_with(dataset_ref, 'Dataset') THEN (SELECT min(dataset_id) FROM cat WHERE dataset_name = dataset_ref)
              WHEN regexp_matches(regexp_replace(dataset_ref, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
              THEN (SELECT dataset_id FROM ids WHERE ids.dataset_id = TRY_CAST(regexp_replace(dataset_ref, '^\s+|\s+$', '', 'g') AS INTEGER))
         END AS dataset_id
  FROM runs
),
m AS (SELECT DISTINCT ON (run_id, epoch, metric, class_id) run_id, epoch, value FROM epoch_metrics WHERE metric = 'mean_fg_dice'),
l AS (SELECT *, list(value) FILTER (WHERE isfinite(value) OR isinf(value))
                 OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seen FROM m),
e AS (SELECT run_id, epoch, CASE WHEN len(seen) = 0 THEN NULL WHEN len(seen) = 1 THEN seen[1]
                 ELSE list_reduce(seen[2:], lambda a, x: 0.9 * a + (1 - 0.9) * x, seen[1]) END AS ema FROM l),
b AS (SELECT run_id, max(ema) AS best_ema, arg_min(epoch, (-ema, epoch)) AS best_epoch FROM e WHERE ema IS NOT NULL GROUP BY run_id),
pf AS (
  SELECT r.dataset_id, r.configuration, r.plans, CAST(r.fold AS INTEGER) AS fold, max(b.best_ema) AS b
  FROM b JOIN r USING (run_id)
  WHERE r.dataset_id IS NOT NULL AND regexp_matches(r.fold, '^[0-9]+$') AND TRY_CAST(r.fold AS INTEGER) BETWEEN 0 AND 4
  GROUP BY ALL
)
SELECT dataset_id, configuration, plans, CAST(count(*) AS INTEGER) AS folds, avg(b) AS mean_best, count(*) = 5 AS complete
FROM pf GROUP BY ALL
