-- every epoch up to a run's last, with the first time a later one was logged
WITH s AS (
  SELECT run_id, epoch, min(logged_at) AS logged_at FROM epoch_metrics WHERE metric = 'mean_fg_dice' GROUP BY ALL
), e AS (
  SELECT run_id, unnest(range(max(epoch)))::INT AS epoch FROM s GROUP BY run_id
), o AS (
  SELECT e.run_id, e.epoch, min(l.logged_at) AS overtaken_at FROM e JOIN s l ON l.run_id = e.run_id AND l.epoch > e.epoch GROUP BY ALL
)
SELECT o.run_id, o.epoch, o.overtaken_at, s.logged_at AS resolved_at
FROM o LEFT JOIN s USING (run_id, epoch)
WHERE coalesce(s.logged_at, (SELECT max(logged_at) FROM s)) > o.overtaken_at + INTERVAL 600 SECOND
