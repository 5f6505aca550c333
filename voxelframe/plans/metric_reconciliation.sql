-- logged mean foreground Dice against the value recomputed from pooled step counts
WITH s AS (SELECT DISTINCT ON (run_id, epoch, rank, step) * FROM val_steps),
ok AS (
  SELECT * FROM s
  WHERE tp_hard IS NOT NULL AND fp_hard IS NOT NULL AND fn_hard IS NOT NULL
    AND len(tp_hard) = len(fp_hard) AND len(tp_hard) = len(fn_hard)
    AND list_count(tp_hard) = len(tp_hard) AND list_count(fp_hard) = len(fp_hard) AND list_count(fn_hard) = len(fn_hard)
),
c AS (SELECT run_id, epoch, i, sum(tp_hard[i]) AS tp, sum(fp_hard[i]) AS fp, sum(fn_hard[i]) AS fn
      FROM ok, range(1, len(tp_hard) + 1) AS r(i) GROUP BY ALL),
e AS (SELECT DISTINCT run_id, epoch FROM ok),
rec AS (SELECT e.run_id, e.epoch,
               avg(CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END) AS recomputed
        FROM e LEFT JOIN c USING (run_id, epoch) GROUP BY ALL),
lg AS (SELECT run_id, epoch, max(CASE WHEN (NOT isfinite(value) AND NOT isinf(value)) THEN NULL ELSE value END) AS logged
       FROM epoch_metrics WHERE metric = 'mean_fg_dice' GROUP BY ALL)
SELECT run_id, epoch, logged, recomputed, logged - recomputed AS diff,
       (logged IS NULL AND recomputed IS NULL) OR coalesce(abs(logged - recomputed) <= 1e-6, false) AS agree
FROM lg JOIN rec USING (run_id, epoch)
