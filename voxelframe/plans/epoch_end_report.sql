-- moving average of mean Dice, best flags and checkpoint tags per run and logged epoch
WITH m AS (SELECT DISTINCT ON (run_id, epoch, metric, class_id) run_id, epoch, value FROM epoch_metrics
           WHERE metric = 'mean_fg_dice'),
l AS (
  SELECT m.*, value AS mean_fg_dice,
         list(CASE WHEN (NOT isfinite(value) AND NOT isinf(value)) THEN NULL ELSE value END) FILTER (WHERE NOT (NOT isfinite(value) AND NOT isinf(value)))
           OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seen
  FROM m
),
e AS (
  SELECT *, CASE WHEN len(seen) = 0 THEN NULL WHEN len(seen) = 1 THEN seen[1]
                 ELSE list_reduce(seen[2:], lambda a, x: 0.9 * a + (1 - 0.9) * x, seen[1]) END AS ema
  FROM l
),
b AS (
  SELECT *, ema IS NOT NULL AND coalesce(ema > max(ema) OVER (PARTITION BY run_id ORDER BY epoch
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS is_best
  FROM e
)
SELECT b.run_id, b.epoch, b.mean_fg_dice, b.ema, b.is_best,
       CASE WHEN r.disable_checkpointing THEN []::VARCHAR[]
            ELSE list_filter([CASE WHEN (b.epoch + 1) % r.save_every = 0 AND b.epoch <> r.num_epochs - 1 THEN 'latest' END,
                              CASE WHEN b.is_best THEN 'best' END,
                              CASE WHEN b.epoch = r.num_epochs - 1 THEN 'final' END], lambda t: t IS NOT NULL) END AS tags
FROM b JOIN runs r USING (run_id)
