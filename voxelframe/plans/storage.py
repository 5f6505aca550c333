"""Jobs that write tables: the catalog, clean cases, voxel table, metric log, clean step table,
exported predictions and model state. Each writes under a fresh folder of the shared work folder
(``spark.checkpoint.dir``) and returns the table read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelframe.operators import validation
from voxelframe.session import cut_lineage, new_output_path
from voxelframe.sources import cases as cs
from voxelframe.sources import catalog, sinks
from voxelframe.sources.tables import read_table


def build_dataset_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse the dataset and plans JSON files into the catalog table; unparsable files are
    quarantined with their path and reason."""
    out = out or new_output_path(spark, "dataset_catalog")
    files = read_table(spark, root, "dataset_files")
    sinks.write_table(catalog.build_dataset_catalog(files), f"{out}/catalog")
    sinks.write_table(catalog.quarantined_files(files), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/catalog")


def ingest_cases(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate raw case deliveries in one pass, write one clean row per valid case and quarantine the rest."""
    out = out or new_output_path(spark, "ingest_cases")
    checked = cut_lineage(cs.checked_cases(read_table(spark, root, "cases"), read_table(spark, root, "dataset_files")))
    sinks.write_table(checked.where("valid").drop("valid", "reason"), f"{out}/cases")
    sinks.write_table(checked.where("not valid").select("case_id", "dataset_id", "reason"), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/cases")


def unpack_case_voxels(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decode every valid case once into a voxel table written so a case is read whole."""
    out = out or new_output_path(spark, "case_voxels")
    v = cs.valid_cases(read_table(spark, root, "cases"), read_table(spark, root, "dataset_files"), ("image", "seg"),
                       dedup=False)
    sinks.write_voxels(cs.case_voxels(sinks.bucket_cases(v)), out)
    return sinks.read_voxels(spark, out)


def block_case_volumes(spark: SparkSession, root: str, block: tuple[int, int, int] = (8, 8, 8), out: str | None = None) -> DataFrame:
    """Store every valid case as small 3-D blocks, of which ``sinks.read_patch`` reads those that a patch touches."""
    out = out or new_output_path(spark, "case_blocks")
    v = cs.valid_cases(read_table(spark, root, "cases"), read_table(spark, root, "dataset_files"), ("image", "seg"))
    size = read_table(spark, root, "cases").agg(F.sum(4 * (F.size("image") + F.coalesce(F.size("seg"), F.lit(0))))).first()[0]
    sinks.write_blocks(cs.case_blocks(v, block), out, size or 0)
    return sinks.read_blocks(spark, out)


def validation_epoch_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Pool validation step counts per run and epoch into pseudo Dice and validation loss; set
    aside malformed step rows with a reason; write the summary, partitioned by run, and its values as rows
    of the metric log, partitioned by run and epoch. A recomputed epoch replaces its earlier result alone."""
    out = out or new_output_path(spark, "validation_summary")
    vs = read_table(spark, root, "val_steps")
    summary = cut_lineage(validation.validation_epoch_summary(vs))
    sinks.write_epochs(summary, f"{out}/summary")
    sinks.append_metrics(spark, validation.metric_rows(summary), f"{out}/metric_log", ("val_loss", "mean_fg_dice", "dice"))
    sinks.write_table(validation.malformed_steps(vs), f"{out}/set_aside")
    cols = summary.columns
    return spark.read.schema(summary.schema).parquet(f"{out}/summary").select(*cols)


def log_epoch_metrics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append the epoch metrics to the long metric log idempotently and return the log."""
    out = out or new_output_path(spark, "metric_log")
    sinks.append_metrics(spark, read_table(spark, root, "epoch_metrics"), out)
    return sinks.read_metric_log(spark, out)


def merge_step_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Upsert the raw step log into the clean step table and return it."""
    out = out or new_output_path(spark, "clean_steps")
    sinks.merge_step_batch(spark, read_table(spark, root, "step_log"), out)
    return sinks.read_clean_steps(spark, out)


def export_predictions(spark: SparkSession, root: str, with_probabilities: bool = False,
                       out: str | None = None) -> DataFrame:
    """Write the current prediction of every (run, case) partitioned by run; rejects aside."""
    out = out or new_output_path(spark, "predictions")
    sinks.export_predictions(spark, read_table(spark, root, "predictions"), read_table(spark, root, "cases"),
                             f"{out}/predictions", with_probabilities, f"{out}/set_aside")
    return sinks.read_predictions(spark, f"{out}/predictions")


def model_roundtrip(spark: SparkSession, root: str, weights_only: bool = False, out: str | None = None) -> DataFrame:
    """Save model state partitioned by run and tag and load it back (whole or weights only)."""
    out = out or new_output_path(spark, "model_state")
    state = read_table(spark, root, "model_state").dropDuplicates(["run_id", "tag", "param_id"])
    sinks.save_model(state, out)
    return sinks.load_model(spark, out, weights_only=weights_only)

