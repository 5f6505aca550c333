WITH latest AS (
  SELECT run_id, epoch, rank, step, loss FROM step_log WHERE phase = 'train'
  QUALIFY row_number() OVER (PARTITION BY run_id, epoch, rank, step ORDER BY ts DESC) = 1
), ranks AS (
  SELECT run_id, epoch, rank, CASE WHEN bool_and(isfinite(loss)) THEN avg(loss) ELSE 'nan'::DOUBLE END AS rank_loss
  FROM latest WHERE loss IS NOT NULL GROUP BY ALL
), compared AS (
  SELECT a.run_id, a.epoch, a.rank, a.rank_loss, median(b.rank_loss) AS others_loss
  FROM ranks a JOIN ranks b ON a.run_id = b.run_id AND a.epoch = b.epoch AND a.rank <> b.rank AND isfinite(b.rank_loss)
  GROUP BY ALL
)
SELECT * FROM compared WHERE isnan(rank_loss) OR abs(rank_loss - others_loss) > 0.1 * abs(others_loss)
