-- origins of the overlapping tiles covering each valid case of every runnable run's dataset
WITH f AS (
  SELECT regexp_extract(path, '([^/]+)/[^/]+$', 1) AS folder, regexp_extract(path, '([^/]+)$', 1) AS file, content
  FROM dataset_files
), cat AS (
  SELECT folder AS dataset_name, CAST(substr(folder, 8, 3) AS INTEGER) AS dataset_id
  FROM f WHERE regexp_matches(folder, '^Dataset[0-9]{3}_.+$') AND file = 'dataset.json' AND json_valid(content)
    AND CASE WHEN json_valid(content) THEN json_type(content, '$.channel_names') END = 'OBJECT' AND CASE WHEN json_valid(content) THEN json_type(content, '$.labels') END = 'OBJECT'
), ids AS (SELECT dataset_id, min(dataset_name) AS dataset_name FROM cat GROUP BY dataset_id),
cfg AS (
  SELECT folder AS dataset_name, regexp_replace(file, '\.json$', '') AS plans, k AS configuration,
         TRY_CAST(content -> ('$.configurations."' || k || '".patch_size') AS INTEGER[]) AS patch_size
  FROM (SELECT * FROM f WHERE regexp_matches(folder, '^Dataset[0-9]{3}_.+$') AND file <> 'dataset.json'
          AND json_valid(content) AND CASE WHEN json_valid(content) THEN json_type(content) END = 'OBJECT'
          AND CASE WHEN json_valid(content) THEN json_type(content, '$.configurations') END = 'OBJECT') AS pf,
       unnest(json_keys(content -> '$.configurations')) AS u(k)
),
r AS (
  SELECT runs.*,
         coalesce(CASE WHEN starts_with(dataset_ref, 'Dataset') THEN (SELECT dataset_name FROM cat WHERE dataset_name = dataset_ref)
                       WHEN regexp_matches(regexp_replace(dataset_ref, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
                       THEN (SELECT dataset_name FROM ids WHERE dataset_id = TRY_CAST(regexp_replace(dataset_ref, '^\s+|\s+$', '', 'g') AS INTEGER))
                  END, NULL) AS resolved,
         regexp_replace(fold, '^\s+|\s+$', '', 'g') AS f
  FROM runs
),
t AS (SELECT run_id, tag, max(epoch) AS epoch FROM checkpoint_log GROUP BY ALL),
h AS (
  SELECT r.*,
    EXISTS (SELECT 1 FROM t WHERE t.run_id = r.run_id AND t.tag = 'checkpoint_final') AS hf,
    EXISTS (SELECT 1 FROM t WHERE t.run_id = r.run_id AND t.tag = 'checkpoint_latest') AS hl,
    EXISTS (SELECT 1 FROM t WHERE t.run_id = r.run_id AND t.tag = 'checkpoint_best') AS hb,
    EXISTS (SELECT 1 FROM t WHERE t.run_id = r.run_id AND t.tag = r.pretrained_tag) AS hp
  FROM r
),
c AS (
  SELECT h.*,
    continue_training AND (pretrained_tag IS NOT NULL OR validation_only) AS conflict,
    CASE WHEN continue_training AND (pretrained_tag IS NOT NULL OR validation_only) THEN NULL
         WHEN continue_training THEN CASE WHEN hf THEN 'checkpoint_final' WHEN hl THEN 'checkpoint_latest'
                                          WHEN hb THEN 'checkpoint_best' END
         WHEN validation_only THEN CASE WHEN hf AND val_best AND hb THEN 'checkpoint_best' WHEN hf THEN 'checkpoint_final' END
         WHEN pretrained_tag IS NOT NULL THEN pretrained_tag END AS start_tag,
    CASE WHEN continue_training AND (pretrained_tag IS NOT NULL OR validation_only) THEN 'error'
         WHEN continue_training THEN 'ok'
         WHEN validation_only THEN CASE WHEN hf THEN 'ok' ELSE 'error' END
         WHEN pretrained_tag IS NOT NULL THEN CASE WHEN hp THEN 'ok' ELSE 'error' END
         ELSE 'fresh' END AS status
  FROM h
),
p AS (
  SELECT c.*, list_filter([
    CASE WHEN resolved IS NULL THEN 'bad_dataset' END,
    CASE WHEN fold IS NULL OR NOT (f = 'all' OR (regexp_matches(f, '^[0-9]+$') AND TRY_CAST(f AS INTEGER) BETWEEN 0 AND 4)) THEN 'bad_fold' END,
    CASE WHEN resolved IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cfg WHERE cfg.dataset_name = c.resolved AND cfg.plans = c.plans
                                                   AND cfg.configuration = c.configuration) THEN 'bad_configuration' END,
    CASE WHEN continue_training AND pretrained_tag IS NOT NULL THEN 'continue_with_pretrained' END,
    CASE WHEN continue_training AND validation_only THEN 'continue_with_validate' END,
    CASE WHEN status = 'error' AND NOT conflict THEN 'no_checkpoint' END], lambda x: x IS NOT NULL) AS problems
  FROM c
),
cf AS (
  SELECT regexp_extract(path, '([^/]+)/[^/]+$', 1) AS folder, regexp_extract(path, '([^/]+)$', 1) AS file, content
  FROM dataset_files
), cd AS (
  SELECT CAST(substr(folder, 8, 3) AS INTEGER) AS dataset_id, folder,
         len(json_keys(content -> '$.channel_names')) AS n_channels, content -> '$.labels' AS labels
  FROM cf WHERE regexp_matches(folder, '^Dataset[0-9]{3}_.+$') AND file = 'dataset.json' AND json_valid(content)
    AND CASE WHEN json_valid(content) THEN json_type(content, '$.channel_names') END = 'OBJECT' AND CASE WHEN json_valid(content) THEN json_type(content, '$.labels') END = 'OBJECT'
), clab AS (
  SELECT dataset_id, folder, n_channels,
         list_distinct(flatten(list_transform(json_keys(labels), lambda k:
           CASE WHEN json_type(labels -> ('$."' || k || '"')) = 'ARRAY'
                THEN TRY_CAST(labels -> ('$."' || k || '"') AS INTEGER[])
                ELSE [TRY_CAST(labels -> ('$."' || k || '"') AS INTEGER)] END))) AS declared
  FROM cd
), ccat AS (SELECT dataset_id, arg_min(n_channels, folder) AS n_channels, arg_min(declared, folder) AS declared
           FROM clab GROUP BY dataset_id),
cc AS (SELECT DISTINCT ON (case_id) * FROM cases),
cv AS (
  SELECT cc.*, ccat.n_channels, ccat.declared FROM cc JOIN ccat USING (dataset_id)
  WHERE len(shape) = 4 AND list_bool_and(list_transform(shape, lambda x: coalesce(x > 0, false)))
    AND shape[1] = n_channels
    AND len(image) = CAST(shape[1] AS BIGINT) * shape[2] * shape[3] * shape[4]
    AND (seg IS NULL OR (len(seg) = CAST(shape[2] AS BIGINT) * shape[3] * shape[4]
         AND list_bool_and(list_transform(seg, lambda s: coalesce(list_contains(declared, s), false)))))
),
ok AS (
  SELECT p.run_id, (SELECT min(dataset_id) FROM cat WHERE cat.dataset_name = p.resolved) AS dataset_id,
         (SELECT cfg.patch_size FROM cfg WHERE cfg.dataset_name = p.resolved AND cfg.plans = p.plans
          AND cfg.configuration = p.configuration) AS ps
  FROM p WHERE len(list_filter(problems, lambda x: x <> 'no_checkpoint')) = 0
),
rc AS (SELECT ok.run_id, cv.case_id, ok.ps, [cv.shape[2], cv.shape[3], cv.shape[4]] AS dims FROM ok JOIN cv USING (dataset_id)),
ax AS (
  SELECT run_id, case_id, list_transform([1, 2, 3], lambda a:
    CASE WHEN dims[a] <= ps[a] THEN [0]
         ELSE list_transform(range(CAST(ceil((dims[a] - ps[a]) / (ps[a] * 0.5)) + 1 AS BIGINT)), lambda i:
                CAST(round_even(i * (dims[a] - ps[a]) / (ceil((dims[a] - ps[a]) / (ps[a] * 0.5))), 0) AS INTEGER)) END) AS o
  FROM rc
)
SELECT DISTINCT run_id, case_id, [CAST(a AS INTEGER), CAST(b AS INTEGER), CAST(c AS INTEGER)] AS origin
FROM ax, unnest(o[1]) AS ua(a), unnest(o[2]) AS ub(b), unnest(o[3]) AS uc(c)
