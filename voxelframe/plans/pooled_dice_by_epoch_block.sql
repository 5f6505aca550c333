-- pseudo Dice per run, class and block of 10 epochs
WITH s AS (SELECT DISTINCT ON (run_id, epoch, rank, step) * FROM val_steps),
ok AS (
  SELECT * FROM s
  WHERE tp_hard IS NOT NULL AND fp_hard IS NOT NULL AND fn_hard IS NOT NULL
    AND len(tp_hard) = len(fp_hard) AND len(tp_hard) = len(fn_hard)
    AND list_count(tp_hard) = len(tp_hard) AND list_count(fp_hard) = len(fp_hard) AND list_count(fn_hard) = len(fn_hard)
),
c AS (
  SELECT run_id, CAST(floor(epoch / 10) AS INTEGER) AS block, CAST(i AS INTEGER) AS class_id,
         sum(tp_hard[i])::BIGINT AS tp, sum(fp_hard[i])::BIGINT AS fp, sum(fn_hard[i])::BIGINT AS fn
  FROM ok, range(1, len(tp_hard) + 1) AS r(i) GROUP BY ALL
)
SELECT *, CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS dice FROM c
