-- final table of the streaming checkpoint retention
WITH s AS (SELECT DISTINCT ON (run_id, epoch, tag) * FROM checkpoint_log),
l AS (SELECT run_id, tag, arg_max(epoch, epoch) AS epoch, arg_max(size_bytes, epoch) AS size_bytes,
             arg_max(saved_at, epoch) AS saved_at FROM s GROUP BY ALL),
f AS (SELECT DISTINCT run_id FROM l WHERE tag = 'checkpoint_final')
SELECT * FROM l WHERE NOT (tag = 'checkpoint_latest' AND run_id IN (SELECT run_id FROM f))
