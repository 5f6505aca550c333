"""Streaming jobs over the tables under a root folder: each runs its stream over the files that
are there (available-now trigger, resumable from its checkpoint) and returns the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelframe.operators import steps
from voxelframe.session import new_output_path
from voxelframe.sources.tables import read_stream, read_table
from voxelframe.streaming import jobs


def stream_validation_dice(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_output_path(spark, "stream_validation_dice")
    jobs.run(jobs.validation_class_updates(read_stream(spark, root, "val_steps")), out)
    return jobs.validation_dice_table(jobs.final(spark, out, ["run_id", "epoch", "pos"]))


def stream_epoch_losses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_output_path(spark, "stream_epoch_losses")
    jobs.run(jobs.latest_step_updates(read_stream(spark, root, "step_log")), out)
    latest = jobs.final(spark, out, steps.STEP_KEYS)
    return steps.epoch_losses(latest)


def stream_loss_windows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_output_path(spark, "stream_loss_windows")
    jobs.run(jobs.loss_window_updates(read_stream(spark, root, "step_log")), out)
    r = jobs.final(spark, out, ["run_id", "window_start"])
    return r.select("run_id", F.col("window_start").cast("timestamp_ntz").alias("window_start"), "steps", "mean_loss",
                    "min_loss", "max_loss")


def stream_divergence_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_output_path(spark, "stream_divergence_alerts")
    jobs.run(jobs.divergence_alert_updates(read_stream(spark, root, "step_log")), out)
    return jobs.final(spark, out, ["run_id"]).select("run_id", "first_ts", "epoch", "rank", "step")


def stream_checkpoint_retention(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_output_path(spark, "stream_checkpoint_retention")
    jobs.run(jobs.checkpoint_save_updates(read_stream(spark, root, "checkpoint_log")), out)
    saves = jobs.final(spark, out, ["run_id", "tag"])
    return jobs.retained_from_saves(saves).select("run_id", "tag", "epoch", "size_bytes", "saved_at")


def streaming_case_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate case deliveries as they land: clean cases upserted by case_id, invalid ones
    quarantined once (``reason`` set in the log)."""
    out = out or new_output_path(spark, "streaming_case_ingest")
    files = read_table(spark, root, "dataset_files")
    jobs.run(jobs.case_ingest_updates(read_stream(spark, root, "cases"), files), out, "append")
    r = jobs.final(spark, out, ["case_id"])
    return r.where(F.col("reason").isNull()).select(*jobs.INGEST_COLUMNS)


def live_epoch_monitor(spark: SparkSession, root: str, out: str | None = None, decay: float = 0.9) -> DataFrame:
    out = out or new_output_path(spark, "live_epoch_monitor")
    runs = read_table(spark, root, "runs")
    jobs.run(jobs.monitor_updates(read_stream(spark, root, "epoch_metrics"), runs, decay), out, "append")
    return jobs.final(spark, out, ["run_id", "epoch"]).select("run_id", "epoch", "ema", "is_best", "tags")


def stream_stalled_epochs(spark: SparkSession, root: str, out: str | None = None, patience_seconds: int = 600) -> DataFrame:
    """Epochs whose missing summary held up the live monitoring of their run, with when it came."""
    out = out or new_output_path(spark, "stream_stalled_epochs")
    jobs.track_stalled_epochs(read_stream(spark, root, "epoch_metrics"), out, patience_seconds)
    return jobs.stalled_epochs(spark, out)
