"""Step-log analytics: epoch losses and durations, throughput, stragglers, restarts, cluster
load, divergence and quantiles over the per-rank step log.

After a restart an epoch's steps are logged again with later timestamps; per
(run_id, epoch, rank, step, phase) only the row with the latest ``ts`` counts. Taking it is a
hash aggregation with ``max_by`` (partial aggregation on the map side, no sort), not a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxelframe.functions import is_finite, round_half_even, seconds_between, warmup_lr

STEP_KEYS = ["run_id", "epoch", "rank", "step", "phase"]


def latest_steps(step_log: DataFrame) -> DataFrame:
    """One row per step key: the latest ``ts`` and its loss (rows equal in key and ts are copies)."""
    return step_log.groupBy(*STEP_KEYS).agg(F.max("ts").alias("ts"), F.max_by("loss", "ts").alias("loss"))


def epoch_losses(step_log: DataFrame) -> DataFrame:
    """Per run and epoch: mean training and validation step loss over counted rows (NULL skipped,
    NaN propagates) and how many non-null losses each mean used."""
    s = latest_steps(step_log)
    tr, va = F.col("phase") == "train", F.col("phase") == "val"
    return s.groupBy("run_id", "epoch").agg(
        F.avg(F.when(tr, F.col("loss"))).alias("train_loss"),
        F.avg(F.when(va, F.col("loss"))).alias("val_loss"),
        F.count(F.when(tr, F.col("loss"))).alias("n_train"),
        F.count(F.when(va, F.col("loss"))).alias("n_val"))


def epoch_durations(step_log: DataFrame) -> DataFrame:
    """Wall time per run and epoch, and per run (epoch NULL), from first and last counted ts."""
    s = latest_steps(step_log)
    # one pass: rollup gives (run, epoch) and (run) rows; the grand total is dropped
    r = s.rollup("run_id", "epoch").agg(F.min("ts").alias("started"), F.max("ts").alias("ended"),
                                        F.grouping_id().alias("_level"))
    return r.where(F.col("_level") < 3).select(
        "run_id", "epoch", "started", "ended", round_half_even(seconds_between("started", "ended"), 2).alias("seconds"))


def _rank_spans(step_log: DataFrame, phase: str | None = None) -> DataFrame:
    s = latest_steps(step_log)
    if phase:
        s = s.where(F.col("phase") == phase)
    return s.groupBy("run_id", "epoch", "rank").agg(
        F.count("*").alias("steps"), F.min("ts").alias("first"), F.max("ts").alias("last"))


def step_throughput(step_log: DataFrame) -> DataFrame:
    """Training steps per second per run, epoch and rank: (steps - 1) / (last - first)."""
    g = _rank_spans(step_log, "train").withColumn("seconds", seconds_between("first", "last"))
    sps = F.when((F.col("steps") >= 2) & (F.col("seconds") != 0), (F.col("steps") - 1) / F.col("seconds"))
    return g.select("run_id", "epoch", "rank", "steps", "seconds", sps.alias("steps_per_second"))


def straggler_ranks(step_log: DataFrame, factor: float = 1.5) -> DataFrame:
    """Ranks whose epoch span exceeds ``factor`` times the median span of the run's ranks.

    The median is exact (mean of the two middle spans for an even count); its window holds one
    row per rank of an epoch, bounded by the run's world size.
    """
    g = _rank_spans(step_log).withColumn("span", seconds_between("first", "last"))
    w = Window.partitionBy("run_id", "epoch")
    g = g.withColumn("median_span", F.median("span").over(w)).withColumn("n_ranks", F.count("*").over(w))
    return g.where((F.col("n_ranks") >= 2) & (F.col("span") > F.lit(factor) * F.col("median_span"))).select(
        "run_id", "epoch", "rank", "span", "median_span")


def detect_restarts(step_log: DataFrame) -> DataFrame:
    """Epochs whose steps were logged again later: relogged keys, restart time and the gap since
    the last first-logged step of the epoch."""
    # distinct ts values of one step key are bounded by the restarts that relogged it
    k = step_log.groupBy(*STEP_KEYS).agg(F.array_sort(F.collect_set("ts")).alias("t")).select(
        *STEP_KEYS, F.col("t")[0].alias("first"), F.get("t", 1).alias("second"), F.size("t").alias("n_ts"))
    e = k.groupBy("run_id", "epoch").agg(
        F.count(F.when(F.col("n_ts") > 1, 1)).alias("relogged_steps"),
        F.min("second").alias("restarted_at"), F.max("first").alias("last_first"))
    return e.where(F.col("relogged_steps") > 0).select(
        "run_id", "epoch", "relogged_steps", "restarted_at",
        seconds_between("last_first", "restarted_at").alias("gap_seconds"))


def hourly_cluster_load(step_log: DataFrame) -> DataFrame:
    """Per hour: distinct runs, distinct (run, rank) workers and all step rows (repeats included).

    Rows first collapse to one per (hour, run, rank) on the map side, so the distinct counts run
    over that small table."""
    h = step_log.select(F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour"), "run_id", "rank")
    w = h.groupBy("hour", "run_id", "rank").agg(F.count("*").alias("n"))
    return w.groupBy("hour").agg(F.countDistinct("run_id").alias("runs"), F.count("*").alias("workers"),
                                 F.sum("n").alias("steps"))


def diverged_runs(step_log: DataFrame, epoch_metrics: DataFrame) -> DataFrame:
    """Runs whose step losses or logged epoch losses turned non-finite, with the first epoch of each."""
    bad = step_log.where(F.col("loss").isNotNull() & ~is_finite("loss"))
    s = bad.groupBy("run_id").agg(F.min("epoch").alias("first_step_epoch"), F.count("*").alias("nonfinite_steps"))
    m = (epoch_metrics.where(F.col("metric").isin("train_loss", "val_loss") & F.col("value").isNotNull()
                             & ~is_finite("value"))
         .groupBy("run_id").agg(F.min("epoch").alias("first_metric_epoch")))
    j = s.join(m, "run_id", "full")
    return j.select("run_id", "first_step_epoch", "first_metric_epoch",
                    F.coalesce("nonfinite_steps", F.lit(0)).alias("nonfinite_steps"))


def warmup_lr_schedule(step_log: DataFrame) -> DataFrame:
    """Learning rate in force at every logged training step."""
    s = step_log.where(F.col("phase") == "train").select("run_id", "step").distinct()
    return s.select("run_id", "step", warmup_lr("step").alias("lr"))


def approx_step_loss_quantiles(step_log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of finite training step losses per run and epoch.

    ``percentile_approx`` keeps a mergeable sketch per group (partial aggregation), so a very
    long epoch never gathers its losses in one task; with ``accuracy`` 10000 the rank error is
    at most n / 10000 and results are actual loss values."""
    s = latest_steps(step_log).where((F.col("phase") == "train") & F.col("loss").isNotNull() & is_finite("loss"))
    g = s.groupBy("run_id", "epoch").agg(
        F.count("*").alias("n"),
        F.percentile_approx("loss", [0.5, 0.95], accuracy).alias("q"))
    return g.select("run_id", "epoch", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def active_workers_per_day(step_log: DataFrame, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Distinct runs and (run, rank) workers active per calendar day.

    With ``exact`` the rows first collapse map-side to one per (day, run, rank), which is tiny,
    and the counts are exact. Without it, HyperLogLog++ sketches with relative error ``rsd``
    are merged instead."""
    d = step_log.select(F.to_date("ts").alias("day"), "run_id", "rank")
    if exact:
        w = d.groupBy("day", "run_id", "rank").agg(F.count("*").alias("n"))
        return w.groupBy("day").agg(F.countDistinct("run_id").alias("runs"), F.count("*").alias("workers"))
    return d.groupBy("day").agg(
        F.approx_count_distinct("run_id", rsd).alias("runs"),
        F.approx_count_distinct(F.struct("run_id", "rank"), rsd).alias("workers"))


def merge_steps(clean: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of raw step rows into the clean step table.

    The clean table keeps per key the latest ts and its loss plus the distinct ts values seen
    (``ts_seen``, bounded by the restarts of one step), so merging is idempotent and independent
    of batch split and order. ``replaced`` counts the superseded earlier ts values.
    """
    b = batch.select(*STEP_KEYS, "loss", "ts", F.array("ts").alias("ts_seen"))
    u = b if clean is None else clean.select(*STEP_KEYS, "loss", "ts", "ts_seen").unionByName(b)
    g = u.groupBy(*STEP_KEYS).agg(
        F.max("ts").alias("ts"), F.max_by("loss", "ts").alias("loss"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("ts_seen")))).alias("ts_seen"))
    return g.select(*STEP_KEYS, "loss", "ts", (F.size("ts_seen") - 1).cast("int").alias("replaced"), "ts_seen")


def current_train_losses(step_log: DataFrame) -> DataFrame:
    """The loss of each training step, from the latest row of its key: a restarted step replaces the earlier one."""
    g = step_log.where(F.col("phase") == "train").groupBy(*STEP_KEYS).agg(F.max_by(F.struct("loss"), "ts").alias("r"))
    return g.select("run_id", "epoch", "rank", "step", "r.loss")


def step_loss_spikes(step_log: DataFrame, factor: float = 1.5) -> DataFrame:
    """Training steps whose loss exceeds ``factor`` times the median of their run's epoch, over all ranks.

    Only finite losses count, and only epochs whose median is above 0."""
    used = current_train_losses(step_log).where(is_finite("loss"))
    medians = used.groupBy("run_id", "epoch").agg(F.median("loss").alias("median_loss")).where(F.col("median_loss") > 0)
    return used.join(medians, ["run_id", "epoch"]).where(F.col("loss") > factor * F.col("median_loss")).select(
        "run_id", "epoch", "rank", "step", "loss", "median_loss")


def rank_loss_drift(step_log: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Ranks whose mean training loss of an epoch is NaN or departs by more than ``tolerance`` from the
    median of the other ranks' finite means.

    A rank with a loss that is NaN or infinite has a NaN mean. An epoch's means are one short list, one for each rank."""
    used = current_train_losses(step_log).where(F.col("loss").isNotNull())
    ranks = used.groupBy("run_id", "epoch", "rank").agg(
        F.when(F.bool_and(is_finite("loss")), F.avg("loss")).otherwise(float("nan")).alias("rank_loss"))
    epochs = ranks.groupBy("run_id", "epoch").agg(F.collect_list(F.struct("rank", "rank_loss")).alias("ranks"))
    rows = epochs.select("run_id", "epoch", F.array_sort(F.filter(F.transform("ranks", lambda r: r["rank_loss"]), is_finite)).alias("means"),
                         F.explode("ranks").alias("r")).select("run_id", "epoch", "means", "r.*")
    own = F.array_position("means", F.col("rank_loss")).cast("int")  # 0 if it is not finite
    others = F.size("means") - (own > 0).cast("int")
    at = lambda i: F.get("means", i + ((own > 0) & (i >= own - 1)).cast("int"))
    middle = F.when(others > 0, (at(F.floor((others - 1) / 2).cast("int")) + at(F.floor(others / 2).cast("int"))) / 2)
    rows = rows.withColumn("others_loss", middle).where(F.col("others_loss").isNotNull())
    return rows.where(F.isnan("rank_loss") | (F.abs(F.col("rank_loss") - F.col("others_loss")) > tolerance * F.abs("others_loss"))).select(
        "run_id", "epoch", "rank", "rank_loss", "others_loss")


def checkpoint_resume_gaps(loads: DataFrame, step_log: DataFrame) -> DataFrame:
    """For each load of a checkpoint, the epochs that its session trained again or left out.

    A session holds the run's training steps after the load, up to the run's next load; loads without
    steps have no row. A run's loads are few and travel to its steps as one list."""
    of_run = loads.groupBy("run_id").agg(F.array_sort(F.collect_set(F.struct("loaded_at", "tag", F.col("epoch").alias("loaded_epoch")))).alias("loads"))
    session = F.element_at(F.filter("loads", lambda l: l["loaded_at"] < F.col("ts")), -1)
    rows = step_log.where(F.col("phase") == "train").join(of_run, "run_id").where(F.col("ts") > F.get("loads", F.lit(0))["loaded_at"])
    epochs = rows.select("run_id", "epoch", session.alias("s")).groupBy("run_id", "s", "epoch").agg(F.count("*").alias("n"))
    g = epochs.groupBy("run_id", "s").agg(F.min("epoch").alias("first_epoch"), F.count_if(F.col("epoch") <= F.col("s.loaded_epoch")).alias("repeated"))
    return g.select("run_id", "s.*", "first_epoch", "repeated", F.greatest(F.col("first_epoch") - F.col("s.loaded_epoch") - 1, F.lit(0)).cast("bigint").alias("skipped")).select(
        "run_id", "loaded_at", "tag", "loaded_epoch", "first_epoch", "repeated", "skipped")
