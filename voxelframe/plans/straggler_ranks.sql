-- ranks whose epoch span exceeds 1.5 times the median span of the epoch's ranks
WITH k AS (SELECT run_id, epoch, rank, step, phase, max(ts) AS ts FROM step_log GROUP BY ALL),
s AS (SELECT run_id, epoch, rank, datediff('microsecond', min(ts), max(ts)) / 1e6 AS span FROM k GROUP BY ALL),
m AS (SELECT *, median(span) OVER (PARTITION BY run_id, epoch) AS median_span,
             count(*) OVER (PARTITION BY run_id, epoch) AS n FROM s)
SELECT run_id, epoch, rank, span, median_span FROM m WHERE n >= 2 AND span > 1.5 * median_span
