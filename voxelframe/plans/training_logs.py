"""Jobs over the training logs: validation step outputs, the epoch metric log and the step log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxelframe.operators import history, steps, validation
from voxelframe.sources.tables import read_table


def collate_step_outputs(spark: SparkSession, root: str) -> DataFrame:
    return validation.collate_outputs(read_table(spark, root, "val_steps"))


def best_epochs_from_steps(spark: SparkSession, root: str, decay: float = 0.9) -> DataFrame:
    return validation.best_epochs_from_steps(read_table(spark, root, "val_steps"), decay)


def pooled_dice_by_epoch_block(spark: SparkSession, root: str, block_epochs: int = 10) -> DataFrame:
    return validation.pooled_dice_by_epoch_block(read_table(spark, root, "val_steps"), block_epochs)


def undefined_dice_classes(spark: SparkSession, root: str) -> DataFrame:
    return validation.undefined_dice_classes(read_table(spark, root, "val_steps"))


def metric_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return validation.metric_reconciliation(read_table(spark, root, "val_steps"),
                                            read_table(spark, root, "epoch_metrics"))


def progress_series(spark: SparkSession, root: str, decay: float = 0.9) -> DataFrame:
    return history.progress_series(read_table(spark, root, "epoch_metrics"), decay)


def latest_report(spark: SparkSession, root: str) -> DataFrame:
    return history.latest_report(read_table(spark, root, "epoch_metrics"))


def epoch_end_report(spark: SparkSession, root: str, decay: float = 0.9) -> DataFrame:
    return history.epoch_end_report(read_table(spark, root, "epoch_metrics"), read_table(spark, root, "runs"), decay)


def best_improvements(spark: SparkSession, root: str, decay: float = 0.9) -> DataFrame:
    return history.best_improvements(read_table(spark, root, "epoch_metrics"), decay)


def epoch_gaps(spark: SparkSession, root: str) -> DataFrame:
    return history.epoch_gaps(read_table(spark, root, "epoch_metrics"))


def train_val_loss_gap(spark: SparkSession, root: str) -> DataFrame:
    return history.train_val_loss_gap(read_table(spark, root, "epoch_metrics"))


def epoch_losses(spark: SparkSession, root: str) -> DataFrame:
    return steps.epoch_losses(read_table(spark, root, "step_log"))


def epoch_durations(spark: SparkSession, root: str) -> DataFrame:
    return steps.epoch_durations(read_table(spark, root, "step_log"))


def step_throughput(spark: SparkSession, root: str) -> DataFrame:
    return steps.step_throughput(read_table(spark, root, "step_log"))


def straggler_ranks(spark: SparkSession, root: str, factor: float = 1.5) -> DataFrame:
    return steps.straggler_ranks(read_table(spark, root, "step_log"), factor)


def detect_restarts(spark: SparkSession, root: str) -> DataFrame:
    return steps.detect_restarts(read_table(spark, root, "step_log"))


def hourly_cluster_load(spark: SparkSession, root: str) -> DataFrame:
    return steps.hourly_cluster_load(read_table(spark, root, "step_log"))


def diverged_runs(spark: SparkSession, root: str) -> DataFrame:
    return steps.diverged_runs(read_table(spark, root, "step_log"), read_table(spark, root, "epoch_metrics"))


def warmup_lr_schedule(spark: SparkSession, root: str) -> DataFrame:
    return steps.warmup_lr_schedule(read_table(spark, root, "step_log"))


def approx_step_loss_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return steps.approx_step_loss_quantiles(read_table(spark, root, "step_log"))


def approx_active_workers(spark: SparkSession, root: str) -> DataFrame:
    return steps.active_workers_per_day(read_table(spark, root, "step_log"))


def validation_class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pooled tp, fp, fn per run, epoch and class (long form) for per-class dashboards."""
    vs = read_table(spark, root, "val_steps")
    return validation.pooled_class_counts(validation.counted_steps(vs))


def step_loss_spikes(spark: SparkSession, root: str) -> DataFrame:
    return steps.step_loss_spikes(read_table(spark, root, "step_log"))


def rank_loss_drift(spark: SparkSession, root: str) -> DataFrame:
    return steps.rank_loss_drift(read_table(spark, root, "step_log"))


def checkpoint_resume_gaps(spark: SparkSession, root: str) -> DataFrame:
    return steps.checkpoint_resume_gaps(read_table(spark, root, "checkpoint_loads"), read_table(spark, root, "step_log"))
