-- starting checkpoint of each launch request
WITH t AS (SELECT run_id, tag, max(epoch) AS epoch FROM checkpoint_log GROUP BY ALL),
r AS (
  SELECT r.*,
    EXISTS (SELECT 1 FROM t WHERE t.run_id = r.run_id AND t.tag = 'checkpoint_final') AS hf,
    EXISTS (SELECT 1 FROM t WHERE t.run_id = r.run_id AND t.tag = 'checkpoint_latest') AS hl,
    EXISTS (SELECT 1 FROM t WHERE t.run_id = r.run_id AND t.tag = 'checkpoint_best') AS hb,
    EXISTS (SELECT 1 FROM t WHERE t.run_id = r.run_id AND t.tag = r.pretrained_tag) AS hp
  FROM runs r
),
c AS (
  SELECT run_id,
    continue_training AND (pretrained_tag IS NOT NULL OR validation_only) AS conflict,
    CASE WHEN continue_training AND (pretrained_tag IS NOT NULL OR validation_only) THEN NULL
         WHEN continue_training THEN CASE WHEN hf THEN 'checkpoint_final' WHEN hl THEN 'checkpoint_latest'
                                          WHEN hb THEN 'checkpoint_best' END
         WHEN validation_only THEN CASE WHEN hf AND val_best AND hb THEN 'checkpoint_best'
                                        WHEN hf THEN 'checkpoint_final' END
         WHEN pretrained_tag IS NOT NULL THEN pretrained_tag END AS tag,
    CASE WHEN continue_training AND (pretrained_tag IS NOT NULL OR validation_only) THEN 'error'
         WHEN continue_training THEN CASE WHEN hf OR hl OR hb THEN 'ok' ELSE 'fresh' END
         WHEN validation_only THEN CASE WHEN hf THEN 'ok' ELSE 'error' END
         WHEN pretrained_tag IS NOT NULL THEN CASE WHEN hp THEN 'ok' ELSE 'error' END
         ELSE 'fresh' END AS status,
    NOT continue_training AND NOT validation_only AND pretrained_tag IS NOT NULL AS weights_only
  FROM r
)
SELECT c.run_id, status, c.tag, CAST(t.epoch AS INTEGER) AS epoch, weights_only
FROM c LEFT JOIN t ON t.run_id = c.run_id AND t.tag = c.tag
