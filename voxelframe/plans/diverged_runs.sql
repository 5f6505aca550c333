-- first epoch with a non-finite loss in the step log and in the metric log
WITH s AS (
  SELECT run_id, min(epoch) AS first_step_epoch, count(*) AS nonfinite_steps
  FROM step_log WHERE loss IS NOT NULL AND NOT isfinite(loss) GROUP BY run_id
), m AS (
  SELECT run_id, min(epoch) AS first_metric_epoch FROM epoch_metrics
  WHERE metric IN ('train_loss', 'val_loss') AND value IS NOT NULL AND NOT isfinite(value) GROUP BY run_id
)
SELECT coalesce(s.run_id, m.run_id) AS run_id, first_step_epoch, first_metric_epoch,
       coalesce(nonfinite_steps, 0) AS nonfinite_steps
FROM s FULL OUTER JOIN m ON s.run_id = m.run_id
