-- final table of the streaming ten-minute training-loss windows
WITH d AS (SELECT DISTINCT run_id, epoch, rank, step, phase, loss, ts FROM step_log)
SELECT run_id, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, count(*) AS steps, avg(loss) AS mean_loss,
       min(loss) AS min_loss, max(loss) AS max_loss
FROM d WHERE phase = 'train' AND loss IS NOT NULL AND isfinite(loss) GROUP BY ALL
