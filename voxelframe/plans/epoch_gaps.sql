-- epochs missing from each run's metric log before its last logged epoch
WITH e AS (SELECT DISTINCT run_id, epoch FROM epoch_metrics),
l AS (SELECT run_id, max(epoch) AS last FROM e GROUP BY run_id)
SELECT l.run_id, CAST(r.epoch AS INTEGER) AS epoch
FROM l, range(0, l.last) AS r(epoch)
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.run_id = l.run_id AND e.epoch = r.epoch)
