"""The fingerprint of a dataset: volume sizes and foreground intensities, from which patch sizes and
intensity normalisation are planned.

Percentiles are exact without sorting or gathering voxels. A float's 32 bits, read in the order of its
value, split into an upper and a lower half. One pass counts the upper halves, which tells in which of them
each percentile lies; a second one counts the values inside those alone. No count table has more than
65,536 rows for a channel, whatever the number of cases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxelframe.operators.sampling import list_array
from voxelframe.session import cut_lineage, small_side

PERCENTILES = {"p005": 0.005, "median": 0.5, "p995": 0.995}
CHANNEL = ["dataset_id", "channel"]

_SUMMARY = ["case_id", "dataset_id", "channel", "n", "mean", "m2", "min", "max", "halves", "counts"]
_SUMMARY_SCHEMA = ("case_id bigint, dataset_id int, channel int, n bigint, mean double, m2 double, min double, max double, "
                   "halves array<int>, counts array<bigint>")
_INSIDE_SCHEMA = "case_id bigint, dataset_id int, channel int, half int, values array<double>, counts array<bigint>"


def _foreground(b: pa.RecordBatch, i: int) -> np.ndarray:
    """Intensities of a case's foreground voxels, one row for each channel."""
    image, seg = (b.column(name)[i].values.to_numpy(zero_copy_only=False) for name in ("image", "seg"))
    return image.astype(np.float32).reshape(-1, seg.size)[:, seg != 0] + np.float32(0)  # -0.0 becomes 0.0


def _upper_half(values: np.ndarray) -> np.ndarray:
    """The upper 16 bits of each float, numbered in the order of the values."""
    bits = values.view(np.uint32)
    return (np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31)) >> 16).astype(np.int32)


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for i in range(b.num_rows):
            rows = []
            for channel, v in enumerate(_foreground(b, i)):
                v = v[np.isfinite(v)]
                d = v.astype(np.float64)
                halves, counts = np.unique(_upper_half(v), return_counts=True)
                figures = (d.mean(), ((d - d.mean()) ** 2).sum(), d.min(), d.max()) if d.size else (None,) * 4
                rows.append((b.column("case_id")[i].as_py(), b.column("dataset_id")[i].as_py(), channel, d.size, *figures, halves, counts))
            *plain, halves, counts = zip(*rows)
            types = [pa.int64(), pa.int32(), pa.int32(), pa.int64()] + [pa.float64()] * 4
            yield pa.RecordBatch.from_arrays([*(pa.array(c, t) for c, t in zip(plain, types)), list_array(halves), list_array(counts)], _SUMMARY)


def _count_inside(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for i in range(b.num_rows):
            foreground, rows = _foreground(b, i), []
            for wanted in b.column("wanted")[i].as_py():
                v = foreground[wanted["channel"]]
                v = v[np.isfinite(v)]
                values, counts = np.unique(v[_upper_half(v) == wanted["half"]], return_counts=True)
                rows.append((wanted["channel"], wanted["half"], values.astype(np.float64), counts))
            channel, half, values, counts = zip(*rows)
            same = lambda name, t: pa.array([b.column(name)[i].as_py()] * len(rows), t)
            yield pa.RecordBatch.from_arrays([same("case_id", pa.int64()), same("dataset_id", pa.int32()), pa.array(channel, pa.int32()), pa.array(half, pa.int32()),
                                              list_array(values), list_array(counts)], ["case_id", "dataset_id", "channel", "half", "values", "counts"])


def _locate(ranks: DataFrame, counted: DataFrame, keys: list[str], value: str) -> DataFrame:
    """For each rank (from 0) the ``value`` it falls on; ``rank`` becomes its place among the rows of that value."""
    order = Window.partitionBy(*keys).orderBy(value)
    c = counted.withColumn("upto", F.sum("n").over(order)).withColumn("first", F.col("upto") - F.col("n"))
    return ranks.join(c, keys).where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("upto"))).withColumn(
        "rank", F.col("rank") - F.col("first")).drop("n", "upto", "first")


def _histogram(rows: DataFrame, keys: list[str], values: str, value: str) -> DataFrame:
    pairs = rows.select(*keys, F.explode(F.arrays_zip(F.col(values).alias("v"), F.col("counts").alias("n"))).alias("p"))
    return pairs.groupBy(*keys, F.col("p.v").alias(value)).agg(F.sum("p.n").alias("n"))


def dataset_fingerprint(cases: DataFrame) -> DataFrame:
    """Per dataset and channel: cases, median shape, and count, mean, population deviation, range and
    percentiles of the finite intensities at foreground voxels, pooled over the cases.

    ``cases`` are valid labelled deliveries, which may repeat: each is summed up where it is read, and only
    the sums are shuffled. Percentiles interpolate linearly. A channel without such intensities has 0 voxels
    and NULL figures."""
    arrays = cases.select("case_id", "dataset_id", "image", "seg")
    per_case = cut_lineage(arrays.mapInArrow(_summarise, _SUMMARY_SCHEMA).dropDuplicates(["case_id", "channel"]))
    pooled = small_side(per_case.groupBy(*CHANNEL).agg(
        F.count("*").alias("cases"), F.sum("n").alias("voxels"), F.try_divide(F.sum(F.col("n") * F.col("mean")), F.sum("n")).alias("mean"),
        F.min("min").alias("min"), F.max("max").alias("max")))
    off = F.col("mean") - F.col("pooled_mean")
    spread = per_case.join(pooled.select(*CHANNEL, F.col("mean").alias("pooled_mean")), CHANNEL).groupBy(*CHANNEL).agg(
        F.sqrt(F.try_divide(F.sum(F.col("m2") + F.col("n") * off * off), F.sum("n"))).alias("std"))

    place = F.col("q") * (F.col("voxels") - 1)
    ranks = pooled.where("voxels > 0").select(*CHANNEL, "voxels", F.explode(F.array(*map(F.lit, PERCENTILES.values()))).alias("q"))
    ranks = ranks.select(*CHANNEL, "q", (place - F.floor(place)).alias("share"), F.explode(F.array(F.floor(place), F.ceil(place))).alias("rank"))
    ranks = ranks.withColumn("upper", F.row_number().over(Window.partitionBy(*CHANNEL, "q").orderBy("rank")) == 2)
    halves = cut_lineage(_locate(ranks, _histogram(per_case, CHANNEL, "halves", "half"), CHANNEL, "half"))
    wanted = halves.select(*CHANNEL, "half").distinct().groupBy("dataset_id").agg(F.collect_list(F.struct("channel", "half")).alias("wanted"))
    inside = arrays.join(small_side(wanted), "dataset_id").mapInArrow(_count_inside, _INSIDE_SCHEMA).dropDuplicates(["case_id", "channel", "half"])
    found = _locate(halves, _histogram(inside, [*CHANNEL, "half"], "values", "value"), [*CHANNEL, "half"], "value")
    low, high = F.max(F.when(~F.col("upper"), F.col("value"))), F.max(F.when(F.col("upper"), F.col("value")))
    points = found.groupBy(*CHANNEL, "q").agg((low + (high - low) * F.max("share")).alias("value"))
    points = points.groupBy(*CHANNEL).agg(*(F.max(F.when(F.col("q") == q, F.col("value"))).alias(name) for name, q in PERCENTILES.items()))

    shapes = cases.select("case_id", "dataset_id", "z", "y", "x").dropDuplicates(["case_id"]).groupBy("dataset_id").agg(
        F.array(*(F.median(a) for a in "zyx")).alias("median_shape"))
    return pooled.join(shapes, "dataset_id").join(spread, CHANNEL).join(points, CHANNEL, "left").select(
        *CHANNEL, "cases", "median_shape", "voxels", "mean", "std", "min", "p005", "median", "p995", "max")
