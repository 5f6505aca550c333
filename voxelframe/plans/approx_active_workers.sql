-- distinct runs and (run, rank) workers per calendar day
SELECT CAST(ts AS DATE) AS day, count(DISTINCT run_id) AS runs, count(DISTINCT (run_id, rank)) AS workers
FROM step_log GROUP BY ALL
