-- per run and class: validated epochs and those with undefined pooled Dice
WITH s AS (SELECT DISTINCT ON (run_id, epoch, rank, step) * FROM val_steps),
ok AS (
  SELECT * FROM s
  WHERE tp_hard IS NOT NULL AND fp_hard IS NOT NULL AND fn_hard IS NOT NULL
    AND len(tp_hard) = len(fp_hard) AND len(tp_hard) = len(fn_hard)
    AND list_count(tp_hard) = len(tp_hard) AND list_count(fp_hard) = len(fp_hard) AND list_count(fn_hard) = len(fn_hard)
),
c AS (
  SELECT run_id, epoch, CAST(i AS INTEGER) AS class_id, sum(tp_hard[i]) AS tp, sum(fp_hard[i]) AS fp, sum(fn_hard[i]) AS fn
  FROM ok, range(1, len(tp_hard) + 1) AS r(i) GROUP BY ALL
)
SELECT run_id, class_id, count(*) AS epochs, count(*) FILTER (WHERE 2 * tp + fp + fn = 0) AS undefined_epochs
FROM c GROUP BY ALL
