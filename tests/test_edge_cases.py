"""Hand-worked cases for table layouts, damaged input and rewritten partitions. All rows are made up for the tests."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from voxelframe.operators import segmentation, steps
from voxelframe.sources import cases, catalog
from voxelframe.sources.tables import SCHEMAS, read_stream

T0 = datetime(2026, 1, 1)


def test_streams_read_a_file_and_a_folder_of_part_files(spark, scratch, data_dir):
    table = spark.read.parquet(str(data_dir / "sf0.001" / "checkpoint_log.parquet"))
    table.repartition(3).write.parquet(f"{scratch}/checkpoint_log.parquet")
    counts = []
    for i, folder in enumerate([str(data_dir / "sf0.001"), scratch]):
        query = read_stream(spark, folder, "checkpoint_log").writeStream.format("parquet").option("checkpointLocation", f"{scratch}/c{i}").option(
            "path", f"{scratch}/o{i}").trigger(availableNow=True).start()
        query.awaitTermination()
        counts.append(spark.read.parquet(f"{scratch}/o{i}").count())
    assert counts == [table.count()] * 2


def test_a_large_case_unpacks_in_order(spark):
    c, z, y, x = 2, 64, 64, 48
    n = z * y * x
    case = spark.range(1).select(F.lit(5).cast("bigint").alias("case_id"), F.lit(1).alias("dataset_id"), F.lit(c).alias("channels"), F.lit(z).alias("z"), F.lit(y).alias("y"),
                                 F.lit(x).alias("x"), F.lit(n).cast("bigint").alias("n_voxels"), F.transform(F.sequence(F.lit(0), F.lit(c * n - 1)), lambda i: i.cast("float")).alias("image"),
                                 F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: i % 7).alias("seg"))
    v = cases.case_voxels(case).withColumn("i", (F.col("z") * y + F.col("y")) * x + F.col("x"))
    wrong = v.filter((F.get("intensities", F.lit(0)) != F.col("i")) | (F.get("intensities", F.lit(1)) != F.col("i") + n) | (F.col("label") != F.col("i") % 7))
    assert v.count() == n and wrong.count() == 0 and v.select("i").distinct().count() == n


@pytest.mark.parametrize("text,ok", [('{"a": 1}', True), (' {"a": {"b": [1, 2]}} \n', True), ("{'a': 1}", False), ('{"a": 1} more', False), ('{"a": 1}, {"b": 2}', False), ('{"a": ', False), ("[1]", False), (None, False)])
def test_only_one_strict_json_object_is_parsable(spark, text, ok):
    assert spark.createDataFrame([(text,)], "t string").select(catalog.is_json_object("t")).first()[0] is ok


def test_folders_that_share_an_id_resolve_by_name(spark):
    content = '{"channel_names": {"0": "CT"}, "labels": {"background": 0, "a": 1}}'
    files = spark.createDataFrame([(f"p/{d}/dataset.json", content, T0) for d in ("Dataset007_A", "Dataset007_B")], SCHEMAS["dataset_files"])
    runs = spark.createDataFrame([(1, "Dataset007_B"), (2, "7"), (3, "dataset007_B")], "run_id long, dataset_ref string")
    got = {r["run_id"]: (r["dataset_name"], r["valid"]) for r in catalog.resolve_dataset_refs(runs, files).collect()}
    assert got == {1: ("Dataset007_B", True), 2: ("Dataset007_A", True), 3: (None, False)}


def test_loss_without_foreground_has_no_soft_dice(spark):
    rows = spark.createDataFrame([(1, [0], [0, 0], [0.5, 1.0], 2)], "run_id long, declared array<int>, seg array<int>, probs array<float>, n_voxels long")
    got = segmentation.segmentation_loss(rows).first()
    assert abs(got["ce"] - math.log(2) / 2) < 1e-9 and got["soft_dice"] is None and got["voxels"] == 2


def log(spark, rows):
    return spark.createDataFrame([(1, e, r, s, "train", loss, T0 + timedelta(minutes=m)) for e, r, s, loss, m in rows], SCHEMAS["step_log"])


def test_loss_spikes_use_the_restarted_step(spark):
    rows = [(0, 0, 0, 1.0, 0), (0, 0, 1, 9.0, 1), (0, 0, 1, 1.2, 5), (0, 1, 0, 2.0, 0), (0, 1, 1, math.nan, 1), (0, 1, 2, None, 2), (0, 1, 2, None, 2)]
    assert [tuple(r) for r in steps.step_loss_spikes(log(spark, rows)).collect()] == [(1, 0, 1, 0, 2.0, 1.2)]


def test_drifting_ranks_are_compared_with_the_others(spark):
    rows = [(0, 0, 0, 1.0, 0), (0, 1, 0, 1.0, 0), (0, 2, 0, 2.0, 0), (0, 3, 0, math.inf, 0), (1, 0, 0, 5.0, 9), (2, 0, 0, math.nan, 9), (2, 1, 0, math.nan, 9)]
    got = {r["rank"]: (r["rank_loss"], r["others_loss"]) for r in steps.rank_loss_drift(log(spark, rows)).collect()}
    assert set(got) == {0, 1, 2, 3} and got[2] == (2.0, 1.0) and got[0] == (1.0, 1.5) and math.isnan(got[3][0]) and got[3][1] == 1.0


def test_resume_gaps_by_session(spark):
    at = lambda m: T0 + timedelta(minutes=m)
    loads = spark.createDataFrame([(1, "latest", 3, at(10)), (1, "latest", 3, at(10)), (1, "best", 4, at(20)), (1, "best", 4, at(30))], SCHEMAS["checkpoint_loads"])
    rows = [(3, 0, 0, 1.0, 5), (3, 0, 0, 1.0, 11), (4, 0, 1, 1.0, 20), (7, 0, 2, None, 21)]
    got = sorted(tuple(r)[1:] for r in steps.checkpoint_resume_gaps(loads, log(spark, rows)).collect())
    assert got == [(at(10), "latest", 3, 3, 1, 0), (at(20), "best", 4, 7, 0, 2)]
