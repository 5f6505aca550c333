-- distinct runs and workers per hour of step activity
SELECT date_trunc('hour', ts) AS hour, count(DISTINCT run_id) AS runs,
       count(DISTINCT (run_id, rank)) AS workers, count(*) AS steps
FROM step_log GROUP BY ALL
