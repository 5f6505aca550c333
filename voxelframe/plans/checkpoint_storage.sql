-- bytes kept after overwrites and cleanup, written and freed per run
WITH s AS (SELECT DISTINCT ON (run_id, epoch, tag) * FROM checkpoint_log),
f AS (SELECT DISTINCT run_id FROM s WHERE tag = 'checkpoint_final'),
k AS (
  SELECT s.*, epoch = max(epoch) OVER (PARTITION BY run_id, tag)
              AND NOT (tag = 'checkpoint_latest' AND run_id IN (SELECT run_id FROM f)) AS keep
  FROM s
)
SELECT run_id, sum(CASE WHEN keep THEN size_bytes ELSE 0 END)::BIGINT AS kept_bytes,
       sum(size_bytes)::BIGINT AS written_bytes,
       (sum(size_bytes) - sum(CASE WHEN keep THEN size_bytes ELSE 0 END))::BIGINT AS freed_bytes,
       CAST(count(*) FILTER (WHERE keep) AS INTEGER) AS kept_tags
FROM k GROUP BY run_id
