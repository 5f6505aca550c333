-- the metric log: one row per (run, epoch, metric, class) with its latest logged value
SELECT run_id, epoch, metric, class_id, arg_max_null(value, logged_at) AS value, max(logged_at) AS logged_at
FROM epoch_metrics GROUP BY run_id, epoch, metric, class_id
