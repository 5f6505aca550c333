-- latest ts per step key; mean train and val loss per epoch
WITH k AS (
  SELECT run_id, epoch, rank, step, phase, arg_max_null(loss, ts) AS loss
  FROM step_log GROUP BY ALL
)
SELECT run_id, epoch,
       avg(loss) FILTER (WHERE phase = 'train') AS train_loss,
       avg(loss) FILTER (WHERE phase = 'val') AS val_loss,
       count(loss) FILTER (WHERE phase = 'train') AS n_train,
       count(loss) FILTER (WHERE phase = 'val') AS n_val
FROM k GROUP BY ALL
