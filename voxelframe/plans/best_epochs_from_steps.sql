-- pooled per-class Dice -> mean foreground Dice per epoch -> moving average (decay 0.9) -> best flags
WITH s AS (
  SELECT DISTINCT ON (run_id, epoch, rank, step) * FROM val_steps
), ok AS (
  SELECT * FROM s
  WHERE tp_hard IS NOT NULL AND fp_hard IS NOT NULL AND fn_hard IS NOT NULL
    AND len(tp_hard) = len(fp_hard) AND len(tp_hard) = len(fn_hard)
    AND list_count(tp_hard) = len(tp_hard) AND list_count(fp_hard) = len(fp_hard) AND list_count(fn_hard) = len(fn_hard)
), c AS (
  SELECT run_id, epoch, i, sum(tp_hard[i]) AS tp, sum(fp_hard[i]) AS fp, sum(fn_hard[i]) AS fn
  FROM ok, range(1, len(tp_hard) + 1) AS r(i) GROUP BY ALL
), e AS (
  SELECT DISTINCT run_id, epoch FROM ok
), d AS (
  SELECT e.run_id, e.epoch,
         avg(CASE WHEN 2 * c.tp + c.fp + c.fn > 0 THEN 2 * c.tp / (2 * c.tp + c.fp + c.fn) END) AS mean_fg_dice
  FROM e LEFT JOIN c USING (run_id, epoch) GROUP BY ALL
), l AS (
  SELECT *, list(mean_fg_dice) FILTER (WHERE mean_fg_dice IS NOT NULL)
              OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seen
  FROM d
), m AS (
  SELECT run_id, epoch, mean_fg_dice,
         CASE WHEN len(seen) = 0 THEN NULL
              WHEN len(seen) = 1 THEN seen[1]
              ELSE list_reduce(seen[2:], lambda a, x: 0.9 * a + (1 - 0.9) * x, seen[1]) END AS ema
  FROM l
)
SELECT run_id, epoch, mean_fg_dice, ema,
       ema IS NOT NULL AND coalesce(ema > max(ema) OVER (PARTITION BY run_id ORDER BY epoch
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS is_best
FROM m
