-- validation minus training loss and consecutive widening epochs
WITH m AS (SELECT DISTINCT ON (run_id, epoch, metric, class_id) * FROM epoch_metrics),
p AS (
  SELECT run_id, epoch, max(value) FILTER (WHERE metric = 'train_loss') AS train_loss,
         max(value) FILTER (WHERE metric = 'val_loss') AS val_loss
  FROM m GROUP BY ALL
),
g AS (
  SELECT *, val_loss - train_loss AS gap FROM p WHERE isfinite(train_loss) AND isfinite(val_loss)
),
i AS (SELECT *, coalesce(gap > lag(gap) OVER (PARTITION BY run_id ORDER BY epoch), false) AS inc FROM g),
r AS (SELECT *, sum(CASE WHEN inc THEN 0 ELSE 1 END) OVER (PARTITION BY run_id ORDER BY epoch) AS grp FROM i)
SELECT run_id, epoch, train_loss, val_loss, gap,
       CAST(row_number() OVER (PARTITION BY run_id, grp ORDER BY epoch) - 1 AS INTEGER) AS widening
FROM r
