"""Jobs for sampling, the per-voxel softmax model, tiled inference and training."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelframe.operators import checkpoints, ensemble, history, model, sampling, tiling, training, validation
from voxelframe.operators import segmentation as seg
from voxelframe.plans import launch
from voxelframe.session import cut_lineage, new_output_path, small_side
from voxelframe.sources import cases as cs
from voxelframe.sources import catalog, sinks
from voxelframe.sources.tables import read_table


def _run_plans(spark: SparkSession, root: str) -> DataFrame:
    """Per run: resolved dataset, channel and foreground-label counts, stripped fold, patch size
    and the launch problems (empty when the run is valid)."""
    runs, files = read_table(spark, root, "runs"), read_table(spark, root, "dataset_files")
    v = catalog.validate_launch_requests(runs, files, all_runs=True)
    ds = catalog.datasets_by_id(files).select(
        "dataset_id", F.col("n_channels").alias("C"), F.size(F.filter("declared", lambda x: x != 0)).alias("K"))
    return v.join(ds, "dataset_id", "left").join(runs.select("run_id", "world_size", "pretrained_tag"), "run_id")


def _valid_cases(spark: SparkSession, root: str, columns, labelled: bool) -> DataFrame:
    return cs.valid_cases(read_table(spark, root, "cases"), read_table(spark, root, "dataset_files"), columns, labelled)


def _fold_plans(spark, root) -> DataFrame:
    p = _run_plans(spark, root)
    return p.where(F.col("dataset_id").isNotNull() & F.col("fold").isNotNull())


def assign_folds(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Training and validation cases of every valid run's fold; invalid runs are reported with a
    reason under ``out``."""
    out = out or new_output_path(spark, "fold_assignment")
    p = _run_plans(spark, root)
    bad = p.where(F.col("dataset_id").isNull() | F.col("fold").isNull()).select(
        "run_id", F.when(F.col("dataset_id").isNull(), F.lit("bad_dataset")).otherwise(F.lit("bad_fold")).alias("reason"))
    sinks.write_table(bad, f"{out}/invalid_runs")
    return sampling.assign_folds(_fold_plans(spark, root), _valid_cases(spark, root, (), True))


def _train_pairs(spark, root) -> DataFrame:
    """(run, training case) pairs, checkpointed: the index over them reads them several times and
    each recomputation would rescan and revalidate the cases."""
    folds = sampling.assign_folds(_fold_plans(spark, root), _valid_cases(spark, root, (), True))
    return cut_lineage(folds.where(F.col("split") == "train").select("run_id", "case_id"))


def sample_batches(spark: SparkSession, root: str, epochs=(0,), steps: int = 250, batch_size: int = 4,
                   seed: int = 0) -> DataFrame:
    runs = _fold_plans(spark, root).select("run_id", "world_size")
    return sampling.sample_batches(runs, _train_pairs(spark, root), epochs, steps, batch_size, seed)


def extract_patches(spark: SparkSession, root: str, epochs=(0,), steps: int = 250, batch_size: int = 4,
                    seed: int = 0) -> DataFrame:
    draws = sample_batches(spark, root, epochs, steps, batch_size, seed)
    rp = _fold_plans(spark, root).where(F.col("patch_size").isNotNull()).select("run_id", "patch_size")
    cases = _valid_cases(spark, root, ("shape", "seg"), True)
    return sampling.extract_patches(draws, rp, cases, seed)


def augment_patches(spark: SparkSession, root: str, epochs=(0,), steps: int = 250, batch_size: int = 4,
                    seed: int = 0) -> DataFrame:
    draws = sample_batches(spark, root, epochs, steps, batch_size, seed)
    rp = _fold_plans(spark, root).where(F.col("patch_size").isNotNull()).select("run_id", "patch_size")
    cases = _valid_cases(spark, root, ("shape", "seg", "image"), True)
    return sampling.augment_patches(draws, rp, cases, seed)


def _model_dataset(spark, root) -> DataFrame:
    return _run_plans(spark, root).where(F.col("dataset_id").isNotNull()).select(
        "run_id", "dataset_id", "C", "K", "patch_size")


def full_batch_gradient(spark: SparkSession, root: str) -> DataFrame:
    ms = model.model_vectors(read_table(spark, root, "model_state"))
    g = model.gradient(ms, _model_dataset(spark, root), _valid_cases(spark, root, ("image", "seg"), True))
    return g.select("run_id", "tag", "param_id", "grad", "grad_norm")


def adamw_step(spark: SparkSession, root: str) -> DataFrame:
    state = read_table(spark, root, "model_state").dropDuplicates(["run_id", "tag", "param_id"])
    g = model.gradient(model.model_vectors(state), _model_dataset(spark, root),
                       _valid_cases(spark, root, ("image", "seg"), True))
    return model.adamw_update(state, g).select("run_id", "tag", "param_id", "weight", "m", "v", "step")


def full_batch_refit(spark: SparkSession, root: str, n_steps: int = 5, out: str | None = None) -> DataFrame:
    """Continue every saved model for ``n_steps`` full-batch AdamW steps; write the final weights
    as a new model state and return the loss at each iteration."""
    out = out or new_output_path(spark, "refit_state")
    cases = _valid_cases(spark, root, ("image", "seg"), True).persist(StorageLevel.MEMORY_AND_DISK)
    losses, final = model.refit(read_table(spark, root, "model_state"), _model_dataset(spark, root), cases, n_steps)
    sinks.save_model(final.select(*sinks.MODEL_COLUMNS), out)
    return losses.select("run_id", "tag", "iteration", "loss")


def predict_with_checkpoint(spark: SparkSession, root: str, tag: str = "checkpoint_final") -> DataFrame:
    ms = model.model_vectors(read_table(spark, root, "model_state").where(F.col("tag") == tag))
    return model.predict(ms, _model_dataset(spark, root), _valid_cases(spark, root, ("image",), False))


def label_new_cases(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Predicted labels and uncertainty of every case without labels, from all finished models of its dataset.

    The result is written under ``out``, where ``left_out`` lists finished models that can't predict, with the reason."""
    out = out or new_output_path(spark, "new_labels")
    final = read_table(spark, root, "model_state").where(F.col("tag") == "checkpoint_final")
    models = cut_lineage(ensemble.finished_models(final, _model_dataset(spark, root)))
    sinks.write_table(models.where(F.col("reason").isNotNull()).select("run_id", "reason"), f"{out}/left_out")
    new = cs.valid_cases(read_table(spark, root, "cases").where(F.col("seg").isNull()), read_table(spark, root, "dataset_files"), ("image",))
    sinks.write_table(ensemble.label_new_cases(new, models.where(F.col("reason").isNull())), f"{out}/labels")
    return spark.read.parquet(f"{out}/labels")


def _tiling_plans(spark, root) -> DataFrame:
    return _run_plans(spark, root).where(F.size("problems") == 0)


def sliding_window_tiles(spark: SparkSession, root: str, step_fraction: float = 0.5) -> DataFrame:
    plans = _tiling_plans(spark, root).select("run_id", "dataset_id", "patch_size")
    return model.sliding_window_tiles(_valid_cases(spark, root, (), False), plans, step_fraction)


def stitch_tiles(spark: SparkSession, root: str, tag: str = "checkpoint_final") -> DataFrame:
    ms = model.model_vectors(read_table(spark, root, "model_state").where(F.col("tag") == tag))
    plans = _tiling_plans(spark, root).select("run_id", "dataset_id", "C", "K", "patch_size")
    return model.stitch_tiles(model.attach_cases(ms, plans, _valid_cases(spark, root, ("image",), False)))


def stitch_case_blocks(spark: SparkSession, root: str, tag: str = "checkpoint_final", block: tuple[int, int, int] = (16, 16, 16)) -> DataFrame:
    """Tiled inference like ``stitch_tiles``, for cases too large for one row: each is cut into blocks and merged block by block."""
    ms = model.model_vectors(read_table(spark, root, "model_state").where(F.col("tag") == tag))
    plans = _tiling_plans(spark, root).select("run_id", "dataset_id", "C", "K", "patch_size")
    dims = _valid_cases(spark, root, (), False).select("case_id", "dataset_id", "z", "y", "x")
    blocks = cs.case_blocks(_valid_cases(spark, root, ("image",), False).withColumn("seg", F.lit(None).cast("array<int>")), block)
    return tiling.stitch_blocks(model.attach_cases(ms, plans, blocks.join(small_side(dims), "case_id")))


def _zeros(plans: DataFrame) -> DataFrame:
    """Fresh states: zero weights and moments at step 0, before epoch 0."""
    zeros = F.array_repeat(F.lit(0.0), ((F.col("C") + 1) * (F.col("K") + 1)).cast("int"))
    return plans.select("run_id", F.lit(-1).alias("epoch"), zeros.alias("w"), zeros.alias("m"), zeros.alias("v"), F.lit(0).cast("bigint").alias("step"))


def _train(spark: SparkSession, root: str, plans: DataFrame, start: DataFrame, steps: int, batch_size: int, seed: int, out: str,
           until: int | None = None, epochs_a_job: int = 10) -> tuple[DataFrame, DataFrame]:
    """Train every run of ``plans`` from its state in ``start`` through its last epoch, or the one before ``until``.

    Under ``out``, ``epochs`` holds the state after every epoch, ``metric_log`` its losses and Dice, and
    ``checkpoints`` what the runs' checkpoint policy keeps. A call with an ``out`` that has epochs goes on
    after them. Returns the newest state of each run, and the runs that can't be trained with the reason."""
    epochs_at, log_at = f"{out}/epochs", f"{out}/metric_log"
    plans = plans.join(start.select("run_id", F.size("w").alias("size")), "run_id")
    folds = sampling.assign_folds(plans, _valid_cases(spark, root, (), True)).where(F.col("split") == "train").select("run_id", "case_id")
    pairs = cut_lineage(folds)
    reason = F.when(F.col("size") != (F.col("C") + 1) * (F.col("K") + 1), F.lit("weights_do_not_fit")).when(F.col("some").isNull(), F.lit("no_training_cases"))
    plans = cut_lineage(plans.join(pairs.select("run_id", F.lit(True).alias("some")).distinct(), "run_id", "left").withColumn("reason", reason))
    able, unable = plans.where(F.col("reason").isNull()), plans.where(F.col("reason").isNotNull()).select("run_id", "reason")
    start, last = cut_lineage(start.join(able.select("run_id"), "run_id", "left_semi")), F.col("num_epochs") if until is None else F.least("num_epochs", F.lit(until))
    saved = lambda: spark.read.schema(training.EPOCH_SCHEMA).parquet(epochs_at) if sinks.exists(spark, epochs_at) else spark.createDataFrame([], training.EPOCH_SCHEMA)

    def newest() -> DataFrame:
        rows = start.unionByName(saved().select(start.columns))
        return rows.groupBy("run_id").agg(F.max_by(F.struct(*start.columns[1:]), "epoch").alias("s")).select("run_id", "s.*")

    cases = _valid_cases(spark, root, ("shape", "image", "seg"), True).persist(StorageLevel.MEMORY_AND_DISK)
    classes = catalog.class_sets(read_table(spark, root, "dataset_files"))
    while True:
        now = cut_lineage(newest())
        next_epoch = F.col("epoch") + 1
        todo = able.join(now.select("run_id", "epoch"), "run_id").where(next_epoch < last)
        todo = cut_lineage(todo.withColumn("epochs", F.sequence(next_epoch, F.least(last - 1, F.col("epoch") + epochs_a_job))).drop("epoch"))
        if not todo.isEmpty():
            training.train_epochs(now.join(todo.select("run_id"), "run_id", "left_semi"), todo, pairs.join(todo.select("run_id"), "run_id", "left_semi"),
                                  cases, steps, batch_size, seed).write.mode("append").parquet(epochs_at)
        fresh = saved()
        if sinks.exists(spark, log_at):  # epochs that an interrupted call has trained but not validated are among the fresh ones
            fresh = fresh.join(sinks.read_metric_log(spark, log_at).where("metric = 'val_loss'").select("run_id", "epoch"), ["run_id", "epoch"], "left_anti")
        fresh = cut_lineage(fresh)
        if not fresh.isEmpty():
            summary = training.validate_epochs(fresh, able, cases, classes)
            names = {"train_loss": "train_loss", "epoch_start": "started", "epoch_end": "ended"}
            rest = fresh.select("run_id", "epoch", F.explode(F.array(*(F.struct(F.lit(m).alias("metric"), F.col(c).alias("value")) for m, c in names.items()))).alias("r"))
            rest = rest.select("run_id", "epoch", "r.metric", F.lit(None).cast("int").alias("class_id"), "r.value", F.localtimestamp().cast("timestamp_ntz").alias("logged_at"))
            sinks.append_metrics(spark, validation.metric_rows(summary).unionByName(rest), log_at)
        if todo.isEmpty():
            break
    cases.unpersist()
    if sinks.exists(spark, log_at):
        history = sinks.read_metric_log(spark, log_at).where("metric = 'mean_fg_dice'").select("run_id", "epoch", F.col("value").alias("mean_fg_dice"))
        kept = training.saved_tags(history, able)
        state = training.state_rows(saved()).join(kept.select("run_id", "epoch", "tag", F.col("ema").alias("best_ema")), ["run_id", "epoch"])
        sinks.write_partitions(state.select(*sinks.MODEL_COLUMNS), f"{out}/checkpoints", ["run_id"])
    return newest(), unable


def _history(spark: SparkSession, out: str) -> DataFrame:
    """Losses and mean Dice of every epoch in a training's metric log."""
    if not sinks.exists(spark, f"{out}/metric_log"):
        return spark.createDataFrame([], "run_id bigint, epoch int, train_loss double, val_loss double, mean_fg_dice double")
    return history.progress_series(sinks.read_metric_log(spark, f"{out}/metric_log")).select("run_id", "epoch", "train_loss", "val_loss", "mean_fg_dice")


def _training_plans(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose dataset, fold and patch size are known, with their epochs and checkpoint settings."""
    runs = read_table(spark, root, "runs").select("run_id", "num_epochs", "save_every", F.coalesce("disable_checkpointing", F.lit(False)).alias("disabled"),
                                                  "continue_training", "validation_only", F.lit(None).cast("double").alias("best_ema"))
    p = _fold_plans(spark, root).where(F.col("patch_size").isNotNull())
    return p.select("run_id", "dataset_id", "C", "K", "fold", "patch_size", "world_size", "problems", "pretrained_tag").join(runs, "run_id")


def resume_training(spark: SparkSession, root: str, steps_per_epoch: int = 250, batch_size: int = 4, seed: int = 0, out: str | None = None,
                    until: int | None = None) -> DataFrame:
    """Train every run that asks to go on from its checkpoint through its last epoch and return the state after it.

    Each epoch is validated and logged, and checkpoints are kept by the run's policy, all under ``out``,
    from where an interrupted call goes on. ``left_out`` there lists continuing runs that aren't trained,
    with the reason. ``until`` stops before that epoch."""
    out = out or new_output_path(spark, "resumed_training")
    runs, log = read_table(spark, root, "runs"), read_table(spark, root, "checkpoint_log")
    asked = launch.launch_plan(spark, root).where(F.col("mode") == "continue")
    loaded = checkpoints.load_resume_state(runs, log, read_table(spark, root, "model_state"))
    loaded = cut_lineage(loaded.join(asked.where("runnable").select("run_id"), "run_id", "left_semi"))
    best = loaded.groupBy("run_id").agg(F.max("best_ema").alias("best_ema"))
    plans = _training_plans(spark, root).drop("best_ema").join(best, "run_id")
    state, unable = _train(spark, root, plans, training.state_vectors(loaded, F.col("start_epoch") - 1), steps_per_epoch, batch_size, seed, out, until)
    why = F.when(~F.col("runnable"), F.concat_ws(",", "problems")).otherwise(F.coalesce("reason", F.lit("no_saved_state")))
    left = asked.join(unable, "run_id", "left").join(state.select("run_id"), "run_id", "left_anti")
    sinks.write_table(left.select("run_id", why.alias("reason")), f"{out}/left_out")
    return training.state_rows(state).select("run_id", "epoch", "param_id", "weight", "m", "v", "step")


def train_segmenter(spark: SparkSession, root: str, epochs: int | None = None, steps_per_epoch: int = 250, batch_size: int = 4, seed: int = 0,
                    out: str | None = None) -> DataFrame:
    """Train every runnable run that starts afresh from zero weights; return the per-epoch history.

    Each run trains for the epochs that it asks for, or ``epochs``. Under ``out`` lie the states, metric log
    and checkpoints, from where an interrupted training goes on."""
    out = out or new_output_path(spark, "training")
    p = _training_plans(spark, root).where((F.size("problems") == 0) & F.col("pretrained_tag").isNull() & ~F.coalesce("validation_only", F.lit(False)) & ~F.coalesce("continue_training", F.lit(False)))
    p = p if epochs is None else p.withColumn("num_epochs", F.lit(epochs))
    _train(spark, root, p, _zeros(p), steps_per_epoch, batch_size, seed, out)
    return _history(spark, out)


def finetune_from_pretrained(spark: SparkSession, root: str, epochs: int | None = None, steps_per_epoch: int = 250, batch_size: int = 4, seed: int = 0,
                             out: str | None = None) -> DataFrame:
    """Train runs that name a pretrained tag from saved weights only, with fresh moments and warm-up; return
    the per-epoch history.

    The weights are the run's own under that tag or, as for a new run, those of another run on the same
    dataset: the one with the best smoothed Dice. Tables are kept under ``out`` as by ``train_segmenter``."""
    out = out or new_output_path(spark, "finetuning")
    every = _training_plans(spark, root)
    p = every.where(F.col("pretrained_tag").isNotNull() & ~F.coalesce("continue_training", F.lit(False)) & ~F.coalesce("validation_only", F.lit(False)))
    p = cut_lineage(p if epochs is None else p.withColumn("num_epochs", F.lit(epochs)))
    donor = F.col("from_run")
    saved = read_table(spark, root, "model_state").dropDuplicates(["run_id", "tag", "param_id"]).withColumnRenamed("run_id", "from_run")
    saved = cut_lineage(saved.join(_model_dataset(spark, root).select(F.col("run_id").alias("from_run"), "dataset_id"), "from_run"))
    offers = saved.groupBy("from_run", "tag", "dataset_id").agg(F.max("best_ema").alias("best")).join(
        p.select("run_id", "dataset_id", F.col("pretrained_tag").alias("tag")), ["dataset_id", "tag"])
    chosen = offers.groupBy("run_id", "tag").agg(F.min_by("from_run", F.struct(donor != F.col("run_id"), -F.coalesce("best", F.lit(-1.0)), donor)).alias("from_run"))
    w = saved.join(chosen, ["from_run", "tag"]).select(
        "run_id", "param_id", "weight", F.lit(0.0).alias("m"), F.lit(0.0).alias("v"), F.lit(0).cast("bigint").alias("step"))
    _train(spark, root, p, training.state_vectors(w, F.lit(-1)), steps_per_epoch, batch_size, seed, out)
    return _history(spark, out)


def cross_validation_training(spark: SparkSession, root: str, epochs: int, steps_per_epoch: int = 250, batch_size: int = 4, seed: int = 0,
                              out: str | None = None) -> DataFrame:
    """One model per fold 0..4 for each dataset, configuration and plans that runs request; each fold's
    best and final validation Dice. Tables are kept under ``out`` as by ``train_segmenter``."""
    out = out or new_output_path(spark, "cross_validation")
    p = _run_plans(spark, root).where(F.col("dataset_id").isNotNull() & F.col("patch_size").isNotNull())
    runs = read_table(spark, root, "runs").select("run_id", "configuration", "plans")
    what = ["dataset_id", "configuration", "plans"]
    combos = p.join(runs, "run_id").groupBy(*what, "C", "K", "patch_size").agg(F.max("world_size").alias("world_size"))
    jobs = combos.select("*", F.explode(F.sequence(F.lit(0), F.lit(4))).alias("fold_no"))
    jobs = cut_lineage(jobs.withColumn("run_id", F.xxhash64(*what, "fold_no")).withColumn("fold", F.col("fold_no").cast("string")))
    settings = {"num_epochs": F.lit(epochs), "save_every": F.lit(epochs), "disabled": F.lit(False), "best_ema": F.lit(None).cast("double")}
    _train(spark, root, jobs.withColumns(settings), _zeros(jobs), steps_per_epoch, batch_size, seed, out)
    g = _history(spark, out).groupBy("run_id").agg(F.max("mean_fg_dice").alias("best_dice"), F.max_by("mean_fg_dice", "epoch").alias("final_dice"))
    # every requested fold keeps a row; a fold whose split leaves no training case has no Dice
    return jobs.join(g, "run_id", "left").select(*what, F.col("fold_no").alias("fold"), "best_dice", "final_dice")


def final_case_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score each run's validation cases with its chosen checkpoint in overlapping tiles, stitch,
    write the predictions and report Dice per run, case and class."""
    out = out or new_output_path(spark, "final_validation")
    runs = read_table(spark, root, "runs")
    chosen = checkpoints.resolve_run_checkpoints(runs, read_table(spark, root, "checkpoint_log"))
    chosen = chosen.where(F.col("tag").isNotNull() & (F.col("status") == "ok")).select("run_id", "tag")
    plans = _fold_plans(spark, root).where(F.col("patch_size").isNotNull())
    ms = model.model_vectors(read_table(spark, root, "model_state")).join(chosen, ["run_id", "tag"])
    plans = plans.select("run_id", "dataset_id", "C", "K", "patch_size", "fold")
    rows = model.attach_cases(ms, plans, _valid_cases(spark, root, ("image",), True))
    preds = model.stitch_tiles(rows.where(sampling.validates("fold", "case_id")))
    preds = preds.withColumn("written_at", F.localtimestamp().cast("timestamp_ntz"))
    sinks.write_partitions(preds.select("run_id", "case_id", "pred", F.col("probs").cast("array<float>").alias("probs"),
                                        "written_at"), f"{out}/predictions", ["run_id"], large=True)
    written = sinks.read_predictions(spark, f"{out}/predictions")
    scored = seg.scored_cases(written, _valid_cases(spark, root, ("seg",), True))
    return seg.evaluate_case_predictions(scored, catalog.class_sets(read_table(spark, root, "dataset_files")))
