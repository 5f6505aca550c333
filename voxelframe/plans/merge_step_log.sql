-- the clean step table: latest row per step key and the superseded earlier timestamps
SELECT run_id, epoch, rank, step, phase, arg_max_null(loss, ts) AS loss, max(ts) AS ts,
       CAST(count(DISTINCT ts) - 1 AS INTEGER) AS replaced
FROM step_log GROUP BY ALL
