-- status line per run
WITH e AS (SELECT run_id, max(epoch) AS last_epoch, count(DISTINCT epoch) AS n FROM epoch_metrics GROUP BY run_id),
c AS (
  SELECT run_id, bool_or(tag = 'checkpoint_final') AS has_final, bool_or(tag = 'checkpoint_latest') AS has_latest,
         bool_or(tag = 'checkpoint_best') AS has_best, max(epoch) FILTER (WHERE tag = 'checkpoint_best') AS best_epoch
  FROM checkpoint_log GROUP BY run_id
)
SELECT r.run_id,
       CASE WHEN e.last_epoch IS NULL THEN 'not_started' WHEN e.last_epoch = r.num_epochs - 1 THEN 'finished'
            ELSE 'interrupted' END AS status,
       e.last_epoch, CAST(e.last_epoch + 1 - e.n AS INTEGER) AS missing_epochs,
       coalesce(c.has_final, false) AS has_final, coalesce(c.has_latest, false) AS has_latest,
       coalesce(c.has_best, false) AS has_best, c.best_epoch
FROM runs r LEFT JOIN e USING (run_id) LEFT JOIN c USING (run_id)
