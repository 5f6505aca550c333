-- training steps per second per run, epoch and rank
WITH k AS (
  SELECT run_id, epoch, rank, step, phase, max(ts) AS ts FROM step_log GROUP BY ALL
), g AS (
  SELECT run_id, epoch, rank, count(*) AS steps, datediff('microsecond', min(ts), max(ts)) / 1e6 AS seconds
  FROM k WHERE phase = 'train' GROUP BY ALL
)
SELECT run_id, epoch, rank, steps, seconds,
       CASE WHEN steps >= 2 AND seconds <> 0 THEN (steps - 1) / seconds END AS steps_per_second
FROM g
