"""Validation of raw case deliveries against the catalog.

A case is valid when its dataset is in the catalog, its shape is four positive entries
[c, z, y, x] with c equal to the dataset's channel count, the image holds c*z*y*x values and the
segmentation is NULL (unlabelled) or holds z*y*x declared labels. Checks run per row with
higher-order functions over the arrays (JVM side, no explode). Rows with the same case_id are
copies, so per-case results are computed per row first and only the small results are
de-duplicated; arrays are shuffled only where an operator needs one copy of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxelframe.sources.catalog import datasets_by_id, strip_ws


def _dims() -> list[Column]:
    return [F.get("shape", i) for i in range(4)]


def with_validation(cases: DataFrame, dataset_files: DataFrame) -> DataFrame:
    """Cases with the dataset's channel count and labels attached and ``reason`` (NULL if valid)."""
    cat = datasets_by_id(dataset_files).select(
        "dataset_id", F.col("n_channels").alias("_channels"), F.col("declared").alias("_declared"),
        F.col("classes").alias("_classes"))
    c, z, y, x = _dims()
    n = (z.cast("bigint") * y * x)
    shape_ok = (F.size("shape") == 4) & F.forall("shape", lambda v: F.coalesce(v > 0, F.lit(False)))
    reason = (F.when(F.col("_channels").isNull(), F.lit("unknown_dataset"))
              .when(F.col("shape").isNull() | ~shape_ok, F.lit("bad_shape"))
              .when(c != F.col("_channels"), F.lit("channel_mismatch"))
              .when(F.col("image").isNull() | (F.size("image") != n * c), F.lit("image_length"))
              .when(F.col("seg").isNotNull() & (F.size("seg") != n), F.lit("seg_length"))
              .when(F.col("seg").isNotNull()
                    & ~F.forall("seg", lambda s: F.coalesce(F.array_contains(F.col("_declared"), s), F.lit(False))),
                    F.lit("undeclared_label")))
    return cases.join(cat, "dataset_id", "left").withColumn("reason", reason).withColumn(
        "n_voxels", F.when(F.col("reason").isNull(), n))


def quarantined_cases(cases: DataFrame, dataset_files: DataFrame) -> DataFrame:
    """Invalid case deliveries once per case, with the reason."""
    v = with_validation(cases, dataset_files).where(F.col("reason").isNotNull())
    return v.select("case_id", "dataset_id", "reason").dropDuplicates(["case_id"])


def checked_cases(cases: DataFrame, dataset_files: DataFrame) -> DataFrame:
    """One small row per case with ``reason`` (NULL if valid): trimmed name, dimensions, voxel and
    foreground counts. A case with valid and invalid deliveries has a row of each kind."""
    c, z, y, x = _dims()
    out = with_validation(cases, dataset_files).select(
        "case_id", "dataset_id", strip_ws("case_name").alias("case_name"),
        c.alias("channels"), z.alias("z"), y.alias("y"), x.alias("x"), "n_voxels",
        F.col("seg").isNotNull().alias("labelled"),
        F.when(F.col("seg").isNotNull(), F.size(F.filter("seg", lambda s: s != 0)).cast("bigint")).alias("fg_voxels"),
        F.size(F.filter("image", lambda p: F.isnan(p))).cast("bigint").alias("nan_values"),
        "reason", F.col("reason").isNull().alias("valid"))
    return out.dropDuplicates(["case_id", "valid"])


def valid_cases(cases: DataFrame, dataset_files: DataFrame, columns=("seg",), labelled: bool = False,
                dedup: bool = True) -> DataFrame:
    """One row per valid case with the dimensions and the requested array columns.

    Always present: case_id, dataset_id, channels, z, y, x, n_voxels and ``classes`` (the
    dataset's foreground classes). Projection happens before de-duplication, so only the
    requested arrays move through the shuffle. With ``dedup=False`` repeated deliveries are
    left in, for a caller that de-duplicates inside its own shuffle."""
    v = with_validation(cases, dataset_files).where(F.col("reason").isNull())
    if labelled:
        v = v.where(F.col("seg").isNotNull())
    c, z, y, x = _dims()
    cols = ["case_id", "dataset_id", c.alias("channels"), z.alias("z"), y.alias("y"), x.alias("x"), "n_voxels",
            F.col("_classes").alias("classes"), F.col("_declared").alias("declared")] + list(columns)
    out = v.select(*cols)
    return out.dropDuplicates(["case_id"]) if dedup else out


def case_voxels(valid: DataFrame, with_intensities: bool = True) -> DataFrame:
    """One row per voxel of each case (C order): z, y, x, the channel intensities and the label.

    Cases are cut into z-slices first, and each slice is exploded by itself, so no voxel row ever
    carries the arrays of a whole case."""
    xy, n = F.col("y") * F.col("x"), F.col("n_voxels").cast("int")
    cut = lambda z: F.struct(
        z.alias("z"),
        (F.slice("seg", z * xy + 1, xy) if "seg" in valid.columns else F.lit(None).cast("array<int>")).alias("seg"),
        (F.transform(F.sequence(F.lit(0), F.col("channels") - 1), lambda ch: F.slice("image", ch * n + z * xy + 1, xy))
         if with_intensities else F.lit(None).cast("array<array<float>>")).alias("image"))
    bucket = ["case_bucket"] if "case_bucket" in valid.columns else []
    slices = valid.select("case_id", "dataset_id", F.col("x").alias("width"), *bucket,
                          F.explode(F.transform(F.sequence(F.lit(0), F.col("z") - 1), cut)).alias("s"))
    size = F.size(F.get("s.image", F.lit(0))) if with_intensities else F.size("s.seg")
    voxel = lambda v: F.struct(v.alias("v"), F.transform("s.image", lambda c: F.get(c, v).cast("double")).alias("intensities"),
                               F.get("s.seg", v).alias("label"))
    voxels = slices.select("case_id", "dataset_id", "width", *bucket, F.col("s.z").alias("z"),
                           F.explode(F.transform(F.sequence(F.lit(0), size - 1), voxel)).alias("p"))
    return voxels.select("case_id", "dataset_id", "z", (F.col("p.v") / F.col("width")).cast("int").alias("y"),
                         (F.col("p.v") % F.col("width")).alias("x"), *(["p.intensities"] if with_intensities else []), "p.label", *bucket)


BLOCK_SCHEMA = "case_id bigint, origin array<int>, size array<int>, image array<float>, seg array<int>, labels array<int>"
#: Values held before blocks are handed on.
_VALUES_AT_ONCE = 1 << 22


def _cut_blocks(block: tuple[int, int, int]):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0

        def batch() -> pa.RecordBatch:
            case, origin, size, image, seg, labels = zip(*rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(case, pa.int64()), *(pa.array(v, pa.list_(pa.int32())) for v in (origin, size)), pa.array(image, pa.list_(pa.float32()), from_pandas=False),
                 *(pa.array(v, pa.list_(pa.int32())) for v in (seg, labels))], [f.split()[0] for f in BLOCK_SCHEMA.split(", ")])

        for b in batches:
            for i in range(b.num_rows):
                c, *dims = (b.column(name)[i].as_py() for name in ("channels", "z", "y", "x"))
                value = lambda name: b.column(name)[i].values.to_numpy(zero_copy_only=False)
                image = value("image").astype(np.float32).reshape(c, *dims)
                seg = value("seg").astype(np.int32).reshape(dims) if b.column("seg")[i].is_valid else None
                for origin in product(*(range(0, d, s) for d, s in zip(dims, block))):
                    size = [min(s, d - o) for o, s, d in zip(origin, block, dims)]
                    at = tuple(slice(o, o + s) for o, s in zip(origin, size))
                    part = None if seg is None else seg[at].ravel()
                    rows.append((b.column("case_id")[i].as_py(), list(origin), size, image[:, *at].ravel(), part, None if part is None else np.unique(part)))
                    held += rows[-1][3].size
                    if held >= _VALUES_AT_ONCE:
                        yield batch()
                        rows, held = [], 0
        if rows:
            yield batch()
    return cut


def case_blocks(valid: DataFrame, block: tuple[int, int, int] = (8, 8, 8)) -> DataFrame:
    """Each case as blocks that start at every multiple of ``block`` [z, y, x] and are cut off at the far borders.

    ``image`` holds a block's intensities channel by channel and ``seg`` its labels, in C order; ``labels``
    lists the distinct ones. No row holds a whole volume."""
    return valid.select("case_id", "channels", "z", "y", "x", "image", "seg").mapInArrow(_cut_blocks(block), BLOCK_SCHEMA)
