WITH latest AS (
  SELECT run_id, epoch, rank, step, loss FROM step_log WHERE phase = 'train'
  QUALIFY row_number() OVER (PARTITION BY run_id, epoch, rank, step ORDER BY ts DESC) = 1
), used AS (
  SELECT *, median(loss) OVER (PARTITION BY run_id, epoch) AS median_loss FROM latest WHERE isfinite(loss)
)
SELECT run_id, epoch, rank, step, loss, median_loss FROM used WHERE median_loss > 0 AND loss > 1.5 * median_loss
