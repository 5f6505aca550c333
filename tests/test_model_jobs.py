"""Brute-force checks of the tiled inference, augmentation, quarantine and training jobs."""

import numpy as np
import pyarrow as pa

from voxelframe.operators import  segmentation
from voxelframe.plans import evaluation, modelling, storage
from voxelframe.sources.tables import read_table


def test_stitched_tiles_equal_direct_prediction(spark, data_dir):
    # the classifier is per voxel, so a weighted mean of tile probabilities is the voxel's own
    root = str(data_dir / "sf0.001")
    direct = {(r.run_id, r.case_id): r for r in modelling.predict_with_checkpoint(spark, root).collect()}
    stitched = modelling.stitch_tiles(spark, root).collect()
    assert stitched
    for r in stitched:
        d = direct[(r.run_id, r.case_id)]
        p, q = np.asarray(d.probs, dtype=float), np.asarray(r.probs, dtype=float)
        ok = ~np.isnan(p)
        assert np.allclose(p[ok], q[ok], atol=1e-12)
        n = len(d.pred)
        voxel_ok = ~np.isnan(p.reshape(-1, n)).any(axis=0)
        assert (np.asarray(d.pred)[voxel_ok] == np.asarray(r.pred)[voxel_ok]).all()


def test_quarantine_and_clean_cases_partition_the_deliveries(spark, data_dir, scratch):
    root = str(data_dir / "odd")
    clean = {r.case_id for r in storage.ingest_cases(spark, root, out=scratch).collect()}
    bad = [r.case_id for r in evaluation.quarantined_cases(spark, root).collect()]
    every = {r.case_id for r in read_table(spark, root, "cases").select("case_id").distinct().collect()}
    assert len(bad) == len(set(bad)) and not (clean & set(bad)) and clean | set(bad) == every


def test_training_history_and_final_validation(spark, data_dir):
    root = str(data_dir / "sf0.001")
    hist = modelling.train_segmenter(spark, root, epochs=2, steps_per_epoch=2).collect()
    assert hist and {r.epoch for r in hist} == {0, 1}
    assert all(r.mean_fg_dice is None or 0.0 <= r.mean_fg_dice <= 1.0 for r in hist)
    assert all(r.train_loss is None or r.train_loss > 0 for r in hist)
    fv = modelling.final_case_validation(spark, root).collect()
    assert all(r.dice is None or 0.0 <= r.dice <= 1.0 for r in fv)


def test_interrupted_training_goes_on_as_if_unbroken(spark, data_dir, scratch):
    root = str(data_dir / "sf0.001")
    whole = modelling.train_segmenter(spark, root, 3, 40, out=f"{scratch}/whole").toPandas().set_index(["run_id", "epoch"]).sort_index()
    modelling.train_segmenter(spark, root, 1, 40, out=f"{scratch}/parts")
    parts = modelling.train_segmenter(spark, root, 3, 40, out=f"{scratch}/parts").toPandas().set_index(["run_id", "epoch"]).sort_index()
    assert len(whole) and whole.index.equals(parts.index)
    assert np.allclose(whole, parts, rtol=1e-9, equal_nan=True)
    loss = whole["train_loss"].unstack("epoch")
    assert (loss[1] < loss[0]).all() and (loss[2] < loss[1]).all()
    saved = [spark.read.parquet(f"{scratch}/{p}/checkpoints").where("tag = 'checkpoint_final'").orderBy("run_id", "param_id").toPandas() for p in ("whole", "parts")]
    assert np.allclose(*(s["weight"] for s in saved), rtol=1e-9) and saved[0]["weight"].abs().max() > 0 and set(saved[0]["epoch"]) == {2}


def test_repeated_deliveries_count_once(spark):
    # made-up case of 1 x 2 x 2 voxels, delivered twice
    row = (7, 3, 1, 1, 2, 2, 4, [0, 2, 2, 0], [1.0, float("nan"), 3.0, 2.0])
    twice = spark.createDataFrame([row, row], "case_id long, dataset_id int, channels int, z int, y int, x int, n_voxels long, seg array<int>, image array<float>")
    census = {r.label: (r.voxels, r.bbox_min, r.bbox_max) for r in segmentation.case_label_census(twice).collect()}
    assert census == {0: (2, [0, 0, 0], [0, 1, 1]), 2: (2, [0, 0, 0], [0, 1, 1])}
    declared = spark.createDataFrame([(3, [0, 1, 2])], "dataset_id int, declared array<int>")
    assert {(r.label, r.voxels, r.cases) for r in segmentation.dataset_class_frequency(twice, declared).collect()} == {(0, 2, 1), (1, 0, 0), (2, 2, 1)}
    [profile] = segmentation.case_intensity_profile(twice).collect()
    assert (profile.mean, profile.min, profile.max, profile.nan_values) == (2.0, 1.0, 3.0, 1)


def test_cross_validation_trains_every_fold(spark, data_dir):
    root = str(data_dir / "sf0.001")
    cv = modelling.cross_validation_training(spark, root, epochs=1, steps_per_epoch=1).collect()
    per = {}
    for r in cv:
        per.setdefault((r.dataset_id, r.configuration), set()).add(r.fold)
    assert per and all(f == {0, 1, 2, 3, 4} for f in per.values())
