-- first and last counted timestamp per epoch and per run
WITH k AS (
  SELECT run_id, epoch, rank, step, phase, max(ts) AS ts FROM step_log GROUP BY ALL
), e AS (
  SELECT run_id, epoch, min(ts) AS started, max(ts) AS ended FROM k GROUP BY ALL
  UNION ALL
  SELECT run_id, NULL, min(ts), max(ts) FROM k GROUP BY run_id
)
SELECT run_id, CAST(epoch AS INTEGER) AS epoch, started, ended,
       round_even(datediff('microsecond', started, ended) / 1e6, 2) AS seconds
FROM e
