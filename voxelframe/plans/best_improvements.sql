-- per run: new-best epochs of the smoothed mean Dice over all logged epochs
WITH m AS (SELECT DISTINCT ON (run_id, epoch, metric, class_id) * FROM epoch_metrics),
p AS (SELECT run_id, epoch, max(value) FILTER (WHERE metric = 'mean_fg_dice') AS v FROM m GROUP BY ALL),
l AS (SELECT *, list(v) FILTER (WHERE v IS NOT NULL AND NOT (NOT isfinite(v) AND NOT isinf(v)))
                 OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seen FROM p),
e AS (SELECT *, CASE WHEN len(seen) = 0 THEN NULL WHEN len(seen) = 1 THEN seen[1]
                     ELSE list_reduce(seen[2:], lambda a, x: 0.9 * a + (1 - 0.9) * x, seen[1]) END AS ema FROM l),
b AS (SELECT *, ema IS NOT NULL AND coalesce(ema > max(ema) OVER (PARTITION BY run_id ORDER BY epoch
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS is_best FROM e)
SELECT run_id, CAST(count(*) FILTER (WHERE is_best) AS INTEGER) AS improvements,
       max(epoch) FILTER (WHERE is_best) AS last_best, max(epoch) AS last_epoch,
       max(epoch) - max(epoch) FILTER (WHERE is_best) AS since_best
FROM b GROUP BY run_id HAVING count(*) FILTER (WHERE is_best) > 0
