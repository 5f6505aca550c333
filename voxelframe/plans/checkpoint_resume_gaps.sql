WITH loads AS (
  SELECT *, lead(loaded_at) OVER (PARTITION BY run_id ORDER BY loaded_at) AS next_load FROM (SELECT DISTINCT * FROM checkpoint_loads)
)
SELECT l.run_id, l.loaded_at, l.tag, l.epoch AS loaded_epoch, min(s.epoch) AS first_epoch,
  count(DISTINCT s.epoch) FILTER (s.epoch <= l.epoch) AS repeated, greatest(min(s.epoch) - l.epoch - 1, 0)::BIGINT AS skipped
FROM loads l JOIN step_log s ON s.run_id = l.run_id AND s.phase = 'train' AND s.ts > l.loaded_at AND (l.next_load IS NULL OR s.ts <= l.next_load)
GROUP BY l.run_id, l.loaded_at, l.tag, l.epoch
