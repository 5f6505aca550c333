-- final table of the streaming validation Dice: the batch summary without the count arrays
WITH s AS (SELECT DISTINCT ON (run_id, epoch, rank, step) * FROM val_steps),
ok AS (
  SELECT * FROM s
  WHERE tp_hard IS NOT NULL AND fp_hard IS NOT NULL AND fn_hard IS NOT NULL
    AND len(tp_hard) = len(fp_hard) AND len(tp_hard) = len(fn_hard)
    AND list_count(tp_hard) = len(tp_hard) AND list_count(fp_hard) = len(fp_hard) AND list_count(fn_hard) = len(fn_hard)
),
c AS (
  SELECT run_id, epoch, i, sum(tp_hard[i]) AS tp, sum(fp_hard[i]) AS fp, sum(fn_hard[i]) AS fn
  FROM ok, range(1, len(tp_hard) + 1) AS r(i) GROUP BY ALL
),
a AS (
  SELECT run_id, epoch, list(CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END ORDER BY i) AS dice,
         avg(CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END) AS mean_fg_dice
  FROM c GROUP BY ALL
),
l AS (SELECT run_id, epoch, avg(loss) AS val_loss, count(*) AS n_steps FROM ok GROUP BY ALL)
SELECT l.run_id, l.epoch, coalesce(a.dice, []) AS dice, a.mean_fg_dice, l.val_loss, l.n_steps
FROM l LEFT JOIN a USING (run_id, epoch)
