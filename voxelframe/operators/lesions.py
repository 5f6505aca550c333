"""Connected components of segmentations: clean-up of stray predictions and detection of separate lesions.

Two voxels are connected if they share a face and have the same value. A task labels whole cases with
NumPy: rows of equal voxels become runs, and runs that touch in the next row or slice are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxelframe.operators.validation import dice


def components(volume: np.ndarray) -> np.ndarray:
    """For each voxel of a 3-D volume, the C-order index of the first voxel of its component."""
    starts = np.ones(volume.shape, bool)
    starts[..., 1:] = volume[..., 1:] != volume[..., :-1]
    run = (np.cumsum(starts.ravel()) - 1).reshape(volume.shape)
    touching = [np.stack([run[a][same], run[b][same]]) for a, b in ((np.s_[1:], np.s_[:-1]), (np.s_[:, 1:], np.s_[:, :-1]))
                if (same := volume[a] == volume[b]).any()]
    parent = np.arange(run.flat[-1] + 1 if run.size else 0)
    if touching:
        links = np.unique(np.concatenate(touching, axis=1), axis=1)
        while True:
            roots = np.sort(parent[links], axis=0)
            apart = roots[0] != roots[1]
            if not apart.any():
                break
            links = links[:, apart]
            np.minimum.at(parent, roots[1, apart], roots[0, apart])
            while not np.array_equal(up := parent[parent], parent):
                parent = up
    return np.flatnonzero(starts)[parent][run]


def _by_case(scored: DataFrame, measure: Callable[..., Iterator[tuple]], schema: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows that ``measure`` finds in the true and the predicted volume of each usable prediction."""
    names = [f.strip().split()[0] for f in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(b.num_rows):
                get = lambda c: b.column(c)[i].as_py()
                seg, pred = (b.column(c)[i].values.to_numpy(zero_copy_only=False).reshape(get("z"), get("y"), get("x")) for c in ("seg", "pred"))
                rows = [(get("run_id"), *r) for r in measure(seg, pred, *map(get, extra))]
                if rows:
                    yield pa.RecordBatch.from_pydict({n: pa.array(c, pa.int32() if n in ("label", "class_id", "dataset_id") else pa.int64()) for n, c in zip(names, zip(*rows))})

    return scored.where("usable").select("run_id", "z", "y", "x", "seg", "pred", *extra).mapInArrow(run, schema)


def _largest_only(seg: np.ndarray, pred: np.ndarray) -> Iterator[tuple]:
    """Per label, its voxels in prediction, truth and both, then the first and last again for the largest component alone."""
    first = components(pred)
    roots, sizes = np.unique(first, return_counts=True)
    labels = pred.ravel()[roots]
    for label in np.union1d(pred, seg).tolist():
        if label == 0:
            continue
        is_true, mine = seg == label, labels == label
        counts = int((pred == label).sum()), int(is_true.sum()), int((is_true & (pred == label)).sum())
        kept = (0, 0)
        if mine.any():
            at = np.argmax(sizes[mine])  # on ties the first, whose earliest voxel comes first
            kept = int(sizes[mine][at]), int((is_true & (first == roots[mine][at])).sum())
        yield label, *counts, *kept


def choose_postprocessing(scored: DataFrame, gain: float = 1e-9) -> DataFrame:
    """Per run and predicted label, whether keeping only its largest component in each case raises the mean Dice.

    ``scored`` holds predictions beside the labels of their cases. Labels are cleaned independently; the
    voxels of smaller components become background. Of components of one size the earliest is kept."""
    found = _by_case(scored, _largest_only, "run_id bigint, label int, predicted bigint, truth bigint, hit bigint, kept bigint, kept_hit bigint")
    before = dice("hit", F.col("predicted") - F.col("hit"), F.col("truth") - F.col("hit"))
    after = dice("kept_hit", F.col("kept") - F.col("kept_hit"), F.col("truth") - F.col("kept_hit"))
    g = found.groupBy("run_id", "label").agg(
        F.count("*").alias("cases"), F.avg(before).alias("dice_before"), F.avg(after).alias("dice_after"),
        F.sum(F.col("predicted") - F.col("kept")).alias("removed_voxels"), F.sum("predicted").alias("predicted"))
    return g.where("predicted > 0").select("run_id", "label", "cases", "dice_before", "dice_after", "removed_voxels",
                                           (F.col("dice_after") - F.col("dice_before") > gain).alias("keep_largest"))


def _alone(mask: np.ndarray, other: np.ndarray) -> tuple[int, int, int]:
    """Components of ``mask``, those that ``other`` doesn't touch, and the voxels of these."""
    first = components(mask)
    roots, sizes = np.unique(first[mask], return_counts=True)
    lonely = ~np.isin(roots, first[mask & other])
    return len(roots), int(lonely.sum()), int(sizes[lonely].sum())


def _lesions(seg: np.ndarray, pred: np.ndarray, dataset_id: int, classes: list[dict]) -> Iterator[tuple]:
    for c in classes:
        truth, found = np.isin(seg, c["labels"]), np.isin(pred, c["labels"])
        yield dataset_id, c["class_id"], *_alone(truth, found), *_alone(found, truth)


def lesion_detection(scored: DataFrame) -> DataFrame:
    """Per run, dataset and class, how many separate lesions were found, missed or invented.

    A lesion is a component of all voxels in the class; for a region the voxels of all its labels connect.
    A true lesion is missed if none of its voxels is predicted as the class, and a predicted one is a false
    alarm if none of its voxels truly is."""
    counts = ["lesions", "missed", "missed_voxels", "predicted", "false_alarms", "false_voxels"]
    schema = "run_id bigint, dataset_id int, class_id int, " + ", ".join(f"{c} bigint" for c in counts)
    found = _by_case(scored, _lesions, schema, ("dataset_id", "classes"))
    return found.groupBy("run_id", "dataset_id", "class_id").agg(*(F.sum(c).alias(c) for c in counts))
