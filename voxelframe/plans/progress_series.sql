-- per run and logged epoch: losses, mean Dice, moving average, best flag, duration
WITH m AS (SELECT DISTINCT ON (run_id, epoch, metric, class_id) * FROM epoch_metrics),
p AS (
  SELECT run_id, epoch,
         max(value) FILTER (WHERE metric = 'train_loss') AS train_loss,
         max(value) FILTER (WHERE metric = 'val_loss') AS val_loss,
         max(value) FILTER (WHERE metric = 'mean_fg_dice') AS mean_fg_dice,
         max(value) FILTER (WHERE metric = 'epoch_end') - max(value) FILTER (WHERE metric = 'epoch_start') AS seconds
  FROM m GROUP BY ALL
),
l AS (
  SELECT *, list(mean_fg_dice) FILTER (WHERE mean_fg_dice IS NOT NULL AND NOT (NOT isfinite(mean_fg_dice) AND NOT isinf(mean_fg_dice)))
              OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seen
  FROM p
),
e AS (
  SELECT *, CASE WHEN len(seen) = 0 THEN NULL WHEN len(seen) = 1 THEN seen[1]
                 ELSE list_reduce(seen[2:], lambda a, x: 0.9 * a + (1 - 0.9) * x, seen[1]) END AS ema
  FROM l
)
SELECT run_id, epoch, train_loss, val_loss, mean_fg_dice, ema,
       ema IS NOT NULL AND coalesce(ema > max(ema) OVER (PARTITION BY run_id ORDER BY epoch
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS is_best,
       seconds
FROM e
