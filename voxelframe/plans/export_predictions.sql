-- current prediction of every (run, case) with one label per voxel of a known case
WITH p AS (SELECT run_id, case_id, arg_max(pred, written_at) AS pred, max(written_at) AS written_at
           FROM predictions GROUP BY ALL),
c AS (SELECT DISTINCT ON (case_id) case_id, shape FROM cases)
SELECT p.run_id, p.case_id, p.pred, CAST(NULL AS FLOAT[]) AS probs, p.written_at
FROM p JOIN c USING (case_id)
WHERE len(p.pred) = CAST(c.shape[2] AS BIGINT) * c.shape[3] * c.shape[4]
