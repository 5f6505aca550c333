WITH saved AS (SELECT run_id, tag, max(epoch) AS epoch FROM checkpoint_log GROUP BY 1, 2),
tags AS (
  SELECT run_id, max(epoch) FILTER (WHERE tag = 'checkpoint_final') AS final_epoch, max(epoch) FILTER (WHERE tag = 'checkpoint_latest') AS latest_epoch,
         max(epoch) FILTER (WHERE tag = 'checkpoint_best') AS best_epoch, list(tag) AS all_tags
  FROM saved GROUP BY 1),
checked AS (
  SELECT r.*, t.*  EXCLUDE (run_id),
    list_filter([
      CASE WHEN val_best AND disable_checkpointing THEN 'best_without_checkpointing' END,
      CASE WHEN continue_training AND pretrained_tag IS NOT NULL THEN 'continue_with_pretrained' END,
      CASE WHEN continue_training AND validation_only THEN 'continue_with_validate' END,
      CASE WHEN continue_training THEN NULL
           WHEN validation_only THEN CASE WHEN final_epoch IS NULL THEN 'no_checkpoint' END
           WHEN pretrained_tag IS NOT NULL AND NOT coalesce(list_contains(all_tags, pretrained_tag), false) THEN 'no_checkpoint' END
    ], lambda p: p IS NOT NULL) AS problems,
    CASE WHEN validation_only THEN 0
         ELSE greatest(num_epochs - CASE WHEN continue_training THEN coalesce(final_epoch, latest_epoch, best_epoch, -1) + 1 ELSE 0 END, 0) END AS todo
  FROM runs r LEFT JOIN tags t ON t.run_id = r.run_id)
SELECT run_id, problems, CASE WHEN len(problems) = 0 THEN todo::INT END AS epochs_to_train,
       CASE WHEN len(problems) = 0 THEN CASE WHEN val_best AND (todo > 0 OR best_epoch IS NOT NULL) THEN 'best' ELSE 'final' END END AS weights
FROM checked
