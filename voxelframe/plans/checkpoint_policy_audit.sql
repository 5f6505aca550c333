-- latest and final saves missing from, or not called for by, each run's cadence
WITH l AS (SELECT run_id, max(epoch) AS last_epoch FROM epoch_metrics GROUP BY run_id),
r AS (SELECT runs.*, l.last_epoch FROM runs LEFT JOIN l USING (run_id)),
e AS (
  SELECT run_id, CAST(x.e AS INTEGER) AS epoch, 'checkpoint_latest' AS tag FROM r, range(0, r.last_epoch + 1) AS x(e)
  WHERE NOT r.disable_checkpointing AND r.last_epoch IS NOT NULL AND (x.e + 1) % r.save_every = 0 AND x.e <> r.num_epochs - 1
  UNION ALL
  SELECT run_id, num_epochs - 1, 'checkpoint_final' FROM r
  WHERE NOT r.disable_checkpointing AND r.last_epoch = r.num_epochs - 1
),
p AS (SELECT DISTINCT c.run_id, c.epoch, c.tag FROM checkpoint_log c JOIN runs USING (run_id)
      WHERE c.tag IN ('checkpoint_latest', 'checkpoint_final'))
SELECT coalesce(e.run_id, p.run_id) AS run_id, coalesce(e.epoch, p.epoch) AS epoch, coalesce(e.tag, p.tag) AS tag,
       CASE WHEN p.run_id IS NULL THEN 'missing' ELSE 'unexpected' END AS issue
FROM e FULL OUTER JOIN p ON e.run_id = p.run_id AND e.epoch = p.epoch AND e.tag = p.tag
WHERE e.run_id IS NULL OR p.run_id IS NULL
