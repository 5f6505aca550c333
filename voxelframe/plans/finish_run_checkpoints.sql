-- every distinct save and whether it stays on disk
WITH s AS (SELECT DISTINCT ON (run_id, epoch, tag) * FROM checkpoint_log),
f AS (SELECT DISTINCT run_id FROM s WHERE tag = 'checkpoint_final')
SELECT run_id, tag, epoch,
       epoch = max(epoch) OVER (PARTITION BY run_id, tag)
         AND NOT (tag = 'checkpoint_latest' AND run_id IN (SELECT run_id FROM f)) AS keep,
       size_bytes
FROM s
