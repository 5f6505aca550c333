"""Streaming versions of the log analytics and of case ingest.

Each job reads a table's files as a stream, keeps its state in the state store (checkpointed to
the shared work folder, so a restart resumes where it stopped and redelivered rows are
recognised), and writes its updates to an idempotent change log. The final table is the latest
row per key of the change log, plus the same small finishing step the batch job uses.

No watermark is set: late rows must still land in their epoch or window, so state is kept for
every key (on disk in the state store, not in task memory, with the RocksDB provider).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from voxelframe.functions import is_finite
from voxelframe.operators import history, validation
from voxelframe.operators.checkpoints import FINAL, LATEST
from voxelframe.operators.steps import STEP_KEYS
from voxelframe.sources import cases as cs
from voxelframe.streaming import changelog

VAL_KEYS = ["run_id", "epoch", "rank", "step"]


# ---- validation Dice -------------------------------------------------------------------------

def validation_class_updates(val_steps: DataFrame) -> DataFrame:
    """Streaming: redelivered steps dropped (state), then pooled counts per (run, epoch, class
    position) with the loss folded in at the first position."""
    s = val_steps.dropDuplicates(VAL_KEYS).where(validation.step_problem().isNull())
    s = s.select("run_id", "epoch", "loss", F.posexplode_outer(F.arrays_zip(*validation.COUNT_COLS)).alias("pos", "c"))
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    return s.groupBy("run_id", "epoch", F.coalesce(F.col("pos"), F.lit(-1)).alias("pos")).agg(
        F.sum("c.tp_hard").alias("tp"), F.sum("c.fp_hard").alias("fp"), F.sum("c.fn_hard").alias("fn"),
        F.sum(F.when(first, F.col("loss"))).alias("loss_sum"),
        F.count(F.when(first & F.col("loss").isNotNull(), 1)).alias("loss_n"),
        F.count(F.when(first, 1)).alias("steps"))


def validation_dice_table(class_rows: DataFrame) -> DataFrame:
    """Per run and epoch: Dice per class, mean foreground Dice, validation loss and steps."""
    pos = F.when(F.col("pos") >= 0, F.col("pos"))
    pc = class_rows.withColumn("pos", pos)
    cls = F.when(F.col("pos").isNotNull(), F.struct("pos", "tp", "fp", "fn"))
    e = pc.groupBy("run_id", "epoch").agg(
        F.sort_array(F.collect_list(cls)).alias("cls"),
        F.avg(F.when(F.col("pos").isNotNull(), validation.dice("tp", "fp", "fn"))).alias("mean_fg_dice"),
        (F.sum("loss_sum") / F.sum("loss_n")).alias("val_loss"), F.sum("steps").alias("n_steps"))
    return e.select("run_id", "epoch", F.transform("cls", lambda c: validation.dice(c["tp"], c["fp"], c["fn"])).alias("dice"),
                    "mean_fg_dice", "val_loss", "n_steps")


# ---- step losses -----------------------------------------------------------------------------

def latest_step_updates(step_log: DataFrame) -> DataFrame:
    """Streaming: per step key the latest ts and its loss; a later relog replaces the loss, an
    earlier one changes nothing."""
    return step_log.groupBy(*STEP_KEYS).agg(F.max("ts").alias("ts"), F.max_by("loss", "ts").alias("loss"))


def loss_window_updates(step_log: DataFrame, minutes: int = 10) -> DataFrame:
    """Streaming: finite training losses per run in tumbling event-time windows (aligned to the
    hour); exact repeats are dropped first."""
    s = step_log.dropDuplicates(STEP_KEYS + ["ts"]).where(
        (F.col("phase") == "train") & F.col("loss").isNotNull() & is_finite("loss"))
    g = s.groupBy("run_id", F.window("ts", f"{minutes} minutes")).agg(
        F.count("*").alias("steps"), F.avg("loss").alias("mean_loss"), F.min("loss").alias("min_loss"),
        F.max("loss").alias("max_loss"))
    return g.select("run_id", F.col("window.start").alias("window_start"), "steps", "mean_loss", "min_loss", "max_loss")


def divergence_alert_updates(step_log: DataFrame) -> DataFrame:
    """Streaming: per run, the first non-finite step (smallest ts, then epoch, rank, step)."""
    bad = step_log.where(F.col("loss").isNotNull() & ~is_finite("loss"))
    order = F.struct("ts", "epoch", "rank", "step")
    return bad.groupBy("run_id").agg(F.min(order).alias("o")).select(
        "run_id", F.col("o.ts").alias("first_ts"), F.col("o.epoch").alias("epoch"), F.col("o.rank").alias("rank"),
        F.col("o.step").alias("step"))


def checkpoint_save_updates(checkpoint_log: DataFrame) -> DataFrame:
    """Streaming: per run and tag the save with the largest epoch (a later save overwrites)."""
    return checkpoint_log.groupBy("run_id", "tag").agg(
        F.max_by(F.struct("epoch", "size_bytes", "saved_at"), "epoch").alias("s")).select(
        "run_id", "tag", "s.epoch", "s.size_bytes", "s.saved_at")


def retained_from_saves(saves: DataFrame) -> DataFrame:
    """Drop ``checkpoint_latest`` of runs that have a ``checkpoint_final``."""
    finals = saves.where(F.col("tag") == FINAL).select("run_id").distinct()
    latest = saves.where(F.col("tag") == LATEST).join(finals, "run_id", "left_anti")
    return saves.where(F.col("tag") != LATEST).unionByName(latest)


# ---- case ingest -----------------------------------------------------------------------------

INGEST_COLUMNS = ["case_id", "dataset_id", "case_name", "n_voxels", "labelled", "fg_voxels"]


def case_ingest_updates(cases: DataFrame, dataset_files: DataFrame) -> DataFrame:
    """Streaming: each delivery validated against the (static) catalog once per case_id; the
    per-case results are small, so only they pass the de-duplication state."""
    v = cs.with_validation(cases, dataset_files)
    small = v.select(
        "case_id", "dataset_id", cs.strip_ws("case_name").alias("case_name"), "n_voxels",
        F.col("seg").isNotNull().alias("labelled"),
        F.when(F.col("seg").isNotNull(), F.size(F.filter("seg", lambda s: s != 0)).cast("bigint")).alias("fg_voxels"),
        "reason")
    return small.dropDuplicates(["case_id"])


# ---- live epoch monitor ----------------------------------------------------------------------

MONITOR_OUT = "run_id long, epoch int, ema double, is_best boolean, tags array<string>"
MONITOR_STATE = ("next_epoch int, ema double, best double, pending_epochs array<int>, pending_values array<double>, "
                 "num_epochs int, save_every int, disabled boolean")


def _monitor(decay: float):
    def step(key, frames: Iterator[pd.DataFrame], state):
        run_id = key[0]
        if state.exists:
            nxt, ema, best, pe, pv, num_epochs, save_every, disabled = state.get
            pending = dict(zip(pe or [], pv or []))
        else:
            nxt, ema, best, pending, num_epochs, save_every, disabled = 0, None, None, {}, None, None, False
        for f in frames:
            for r in f.itertuples(index=False):
                num_epochs, save_every, disabled = int(r.num_epochs), int(r.save_every), bool(r.disabled)
                e = int(r.epoch)
                if e >= nxt and e not in pending:
                    pending[e] = None if pd.isna(r.value) else float(r.value)
        out = []
        while nxt in pending:
            v = pending.pop(nxt)
            if v is not None:
                ema = v if ema is None else decay * ema + (1 - decay) * v
            is_best = ema is not None and (best is None or ema > best)
            if is_best:
                best = ema
            tags = []
            if not disabled:
                last = nxt == num_epochs - 1
                if save_every and (nxt + 1) % save_every == 0 and not last:
                    tags.append("latest")
                if is_best:
                    tags.append("best")
                if last:
                    tags.append("final")
            out.append((run_id, nxt, ema, is_best, tags))
            nxt += 1
        keys = sorted(pending)
        state.update((nxt, ema, best, keys, [pending[k] for k in keys], num_epochs, save_every, disabled))
        if out:
            yield pd.DataFrame(out, columns=["run_id", "epoch", "ema", "is_best", "tags"])
    return step


def monitor_updates(epoch_metrics: DataFrame, runs: DataFrame, decay: float = 0.9) -> DataFrame:
    """Streaming: per run, buffer epoch summaries and emit them strictly in epoch order with the
    moving average, new-best flag and checkpoint tags; replayed epochs are ignored and a missing
    epoch holds back the run's later ones (the buffer is bounded by the run's epoch count)."""
    m = epoch_metrics.where(F.col("metric") == "mean_fg_dice").select("run_id", "epoch", "value")
    r = runs.select("run_id", "num_epochs", "save_every", F.coalesce("disable_checkpointing", F.lit(False)).alias("disabled"))
    j = m.join(r, "run_id")
    return j.groupBy("run_id").applyInPandasWithState(
        _monitor(decay), MONITOR_OUT, MONITOR_STATE, "append", GroupStateTimeout.NoTimeout)


# ---- stalled epochs --------------------------------------------------------------------------

EPOCH_KEYS = ["run_id", "epoch"]


def epoch_summary_updates(epoch_metrics: DataFrame) -> DataFrame:
    """Streaming: per run and epoch when its mean Dice was first logged."""
    return epoch_metrics.where(F.col("metric") == "mean_fg_dice").groupBy(*EPOCH_KEYS).agg(F.min("logged_at").alias("logged_at"))


def track_stalled_epochs(epoch_metrics: DataFrame, out: str, patience_seconds: int = 600, compact_every: int = 50) -> None:
    """Streaming: keep one alert for each epoch whose missing summary holds up its run, as ``history.stalled_epochs`` defines it.

    After every batch, alerts that are new, resolved or changed by late rows are appended to the log
    ``<out>/alerts``, and those that late rows disprove are withdrawn there. A replayed batch writes its own
    changes again, so nothing is raised twice. Both logs are compacted every ``compact_every`` batches."""
    log, alerts = f"{out}/log", f"{out}/alerts"

    def raise_alerts(spark: SparkSession, batch_id: int) -> None:
        now = history.stalled_epochs(changelog.latest(spark, log, EPOCH_KEYS), patience_seconds).withColumn("withdrawn", F.lit(False))
        before = changelog.latest(spark, alerts, EPOCH_KEYS, before=batch_id)
        if before is not None:
            gone = before.where(~F.col("withdrawn")).join(now, EPOCH_KEYS, "left_anti").withColumn("withdrawn", F.lit(True))
            same = [now[c].eqNullSafe(before[c]) for c in now.columns]
            now = now.join(before, same, "left_anti").unionByName(gone)
        changelog.write_batch(now, alerts, batch_id)
        if (batch_id + 1) % compact_every == 0:
            changelog.compact(spark, log, EPOCH_KEYS)
            changelog.compact(spark, alerts, EPOCH_KEYS)

    changelog.run_to_end(epoch_summary_updates(epoch_metrics), log, f"{out}/checkpoint", then=raise_alerts)


def stalled_epochs(spark: SparkSession, out: str) -> DataFrame:
    """The alerts that stand, resolved ones included."""
    return changelog.latest(spark, f"{out}/alerts", EPOCH_KEYS).where(~F.col("withdrawn")).select(*EPOCH_KEYS, "overtaken_at", "resolved_at")


def run(stream: DataFrame, out: str, output_mode: str = "update") -> None:
    """Run ``stream`` to the end of the available input, checkpointing under ``out``."""
    changelog.run_to_end(stream, f"{out}/log", f"{out}/checkpoint", output_mode)


def final(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    return changelog.latest(spark, f"{out}/log", keys)
