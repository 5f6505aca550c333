"""Jobs over cases and predictions: ingest, voxel tables, class statistics and the evaluation of
predicted segmentations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxelframe.operators import ensemble, fingerprint, lesions
from voxelframe.operators import segmentation as seg
from voxelframe.sources import cases as cs
from voxelframe.sources import catalog
from voxelframe.session import cut_lineage
from voxelframe.sources.tables import read_table


def _valid(spark, root, columns=("seg",), labelled=False, dedup=True) -> DataFrame:
    return cs.valid_cases(read_table(spark, root, "cases"), read_table(spark, root, "dataset_files"), columns, labelled, dedup)


def _scored(spark, root, with_probs=False) -> DataFrame:
    v = _valid(spark, root, ("seg",), labelled=True)
    return seg.scored_cases(read_table(spark, root, "predictions"), v, with_probs)


def _class_sets(spark, root) -> DataFrame:
    return catalog.class_sets(read_table(spark, root, "dataset_files"))


def encode_region_targets(spark: SparkSession, root: str) -> DataFrame:
    ct = catalog.dataset_class_table(read_table(spark, root, "dataset_files"))
    return seg.encode_region_targets(_valid(spark, root, labelled=True), ct)


def case_label_census(spark: SparkSession, root: str) -> DataFrame:
    return seg.case_label_census(_valid(spark, root, labelled=True, dedup=False))


def dataset_class_frequency(spark: SparkSession, root: str) -> DataFrame:
    cat = catalog.datasets_by_id(read_table(spark, root, "dataset_files"))
    return seg.dataset_class_frequency(_valid(spark, root, labelled=True, dedup=False), cat)


def case_intensity_profile(spark: SparkSession, root: str) -> DataFrame:
    return seg.case_intensity_profile(_valid(spark, root, ("image",), dedup=False))


def voxel_confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    return seg.voxel_confusion_counts(_scored(spark, root), _class_sets(spark, root))


def label_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return seg.label_confusion_matrix(_scored(spark, root))


def evaluate_case_predictions(spark: SparkSession, root: str) -> DataFrame:
    return seg.evaluate_case_predictions(_scored(spark, root), _class_sets(spark, root))


def worst_cases(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return seg.worst_cases(_scored(spark, root), _class_sets(spark, root), k)


def segmentation_loss(spark: SparkSession, root: str) -> DataFrame:
    return seg.segmentation_loss(_scored(spark, root, with_probs=True))


def prediction_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per run with predictions: how many valid labelled cases of its dataset have a usable
    current prediction, how many current predictions were unusable, and the coverage."""
    runs = read_table(spark, root, "runs")
    files = read_table(spark, root, "dataset_files")
    res = catalog.resolve_dataset_refs(runs, files).where("valid").select("run_id", "dataset_id")
    cur = seg.current_predictions(read_table(spark, root, "predictions")).select("run_id", "case_id", F.size("pred").alias("len"))
    # the valid-case list is small and used twice; checkpoint it so the cases are scanned once
    v = cut_lineage(_valid(spark, root, (), labelled=True).select(
        "case_id", F.col("dataset_id").alias("case_dataset"), "n_voxels"))
    j = cur.join(res, "run_id").join(v, "case_id", "left")
    ok = (F.col("case_dataset") == F.col("dataset_id")) & (F.col("len") == F.col("n_voxels"))
    per_run = j.groupBy("run_id", "dataset_id").agg(F.count(F.when(ok, 1)).alias("predicted"),
                                                    F.count(F.when(~F.coalesce(ok, F.lit(False)), 1)).alias("unusable"))
    totals = v.groupBy(F.col("case_dataset").alias("dataset_id")).agg(F.count("*").alias("dataset_cases"))
    out = per_run.join(totals, "dataset_id", "left").fillna(0, ["dataset_cases"])
    return out.select("run_id", "dataset_id", "predicted", "unusable", "dataset_cases",
                      F.try_divide(F.col("predicted"), F.col("dataset_cases")).alias("coverage"))


def quarantined_cases(spark: SparkSession, root: str) -> DataFrame:
    """Invalid case deliveries, once per case, with the first failed check."""
    return cs.quarantined_cases(read_table(spark, root, "cases"), read_table(spark, root, "dataset_files"))


def choose_postprocessing(spark: SparkSession, root: str) -> DataFrame:
    return lesions.choose_postprocessing(_scored(spark, root))


def lesion_detection(spark: SparkSession, root: str) -> DataFrame:
    return lesions.lesion_detection(_scored(spark, root))


def find_best_ensemble(spark: SparkSession, root: str) -> DataFrame:
    return ensemble.find_best_ensemble(_scored(spark, root, with_probs=True), read_table(spark, root, "runs"), _class_sets(spark, root))


def dataset_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    return fingerprint.dataset_fingerprint(_valid(spark, root, ("image", "seg"), labelled=True, dedup=False))
