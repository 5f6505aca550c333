-- one row per de-repeated, well-formed validation step and class position
WITH s AS (
  SELECT DISTINCT ON (run_id, epoch, rank, step) * FROM val_steps
), ok AS (
  SELECT * FROM s
  WHERE tp_hard IS NOT NULL AND fp_hard IS NOT NULL AND fn_hard IS NOT NULL
    AND len(tp_hard) = len(fp_hard) AND len(tp_hard) = len(fn_hard)
    AND list_count(tp_hard) = len(tp_hard) AND list_count(fp_hard) = len(fp_hard) AND list_count(fn_hard) = len(fn_hard)
)
SELECT run_id, epoch, rank, step, CAST(i AS INTEGER) AS class_id,
       tp_hard[i] AS tp, fp_hard[i] AS fp, fn_hard[i] AS fn, loss
FROM ok, range(1, len(tp_hard) + 1) AS r(i)
