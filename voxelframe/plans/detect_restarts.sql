-- epochs whose steps were logged again later
WITH d AS (SELECT DISTINCT run_id, epoch, rank, step, phase, ts FROM step_log),
k AS (
  SELECT run_id, epoch, rank, step, phase, min(ts) AS first, count(*) AS n,
         list_sort(list(ts))[2] AS second
  FROM d GROUP BY ALL
)
SELECT run_id, epoch, count(*) FILTER (WHERE n > 1) AS relogged_steps, min(second) AS restarted_at,
       datediff('microsecond', max(first), min(second)) / 1e6 AS gap_seconds
FROM k GROUP BY ALL HAVING count(*) FILTER (WHERE n > 1) > 0
