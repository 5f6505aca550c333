-- final table of the streaming divergence alerts: first non-finite step per run
SELECT run_id, min(ts) AS first_ts,
       arg_min(epoch, (ts, epoch, rank, step)) AS epoch, arg_min(rank, (ts, epoch, rank, step)) AS rank,
       arg_min(step, (ts, epoch, rank, step)) AS step
FROM step_log WHERE loss IS NOT NULL AND NOT isfinite(loss) GROUP BY run_id
