"""Exact centroid clustering over zone maps.

Vectors of whole numbers are put in the order of a Hilbert curve and cut into small blocks; each
block is stored once with its box, the least and greatest value of every component. In each round a
task looks at a block's box first: a centroid that is farther than another one at every point of the
box can win no vector there. Only the others are compared with the block's vectors, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxelframe.llm.vector_tiles import usable
from voxelframe.session import cut_lineage, new_output_path

VECTORS_A_BLOCK = 256
_BITS = 4
_MOST = 2 ** 63 - 1


def hilbert_keys(places: np.ndarray, bits: int = _BITS) -> list[bytes]:
    """Where each row of small whole numbers (below 2^bits) lies on the Hilbert curve, as bytes in curve order."""
    x = places.astype(np.int64).T.copy()
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(len(x)):
            flip = (x[i] & q) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(flip, q - 1, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[-1] & q, q - 1, 0)
    x ^= turn
    planes = x[None] >> np.arange(bits - 1, -1, -1)[:, None, None] & 1
    return [k.tobytes() for k in np.packbits(planes.reshape(-1, x.shape[1]).T.astype(np.uint8), axis=1)]


def _numbers(*parts: np.ndarray) -> list[np.ndarray]:
    """The parts in doubles if every squared distance between them is exact there, else as Python integers."""
    reach = max((float(np.abs(p.astype(float)).max(initial=0)) for p in parts), default=0.0)
    exact = 4 * parts[0].shape[-1] * reach * reach < 2.0 ** 53
    return [p.astype(np.float64 if exact else object) for p in parts]


def rivals(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that may be nearest, ties included, to some point of a box.

    Against the centroid nearest to the box's middle, the difference of squared distances is linear in
    the point, so its greatest value over the box is at a corner.
    """
    low, high, c = _numbers(low, high, centroids)
    best = int(np.argmin(((2 * c - low - high) ** 2).sum(axis=1)))
    towards = c[best] - c
    lead = (c[best] ** 2).sum() - (c ** 2).sum(axis=1) - 2 * np.where(towards > 0, low * towards, high * towards).sum(axis=1)
    return np.flatnonzero(lead >= 0)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the smaller number on ties, and the exact squared distance."""
    v, c = _numbers(vectors, centroids)
    squares = (v ** 2).sum(axis=1)[:, None] + (c ** 2).sum(axis=1) - 2 * (v @ c.T)
    near = np.argmin(squares, axis=1)
    return near, squares[np.arange(len(v)), near]


def _pack(vectors: np.ndarray) -> bytes:
    """Whole numbers in the narrowest integers that hold them; their width follows from the length."""
    return next(p for p in (vectors.astype(f"<i{w}") for w in (1, 2, 4, 8)) if (p == vectors).all()).tobytes()


def _wholes(vectors: DataFrame, dims: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """(id, v): vectors of ``dims`` usable components as whole numbers, held within 62 bits."""
    whole = lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(2 ** 62)), F.lit(-2 ** 62))
    return vectors.filter(usable(F.col(vector_col)) & (F.size(vector_col) == dims)).select(
        F.col(id_col).cast("long").alias("id"), F.transform(vector_col, whole).alias("v"))


def write_blocks(rows: DataFrame, path: str, dims: int) -> None:
    """Write (id, v) as blocks along the Hilbert curve: ids, vectors and box in each row.

    Equal vectors share a place on the curve, so ids break ties and such vectors fill many blocks."""
    ends = rows.agg(F.min(F.array_min("v")), F.max(F.array_max("v"))).first()
    low, span = float(ends[0] or 0), float((ends[1] or 0) - (ends[0] or 0)) + 1.0

    @F.arrow_udf("binary")
    def key(lists: pa.Array) -> pa.Array:
        v = lists.flatten().to_numpy().reshape(-1, dims)
        return pa.array(hilbert_keys(((v - low) / span * (1 << _BITS)).astype(np.int64).clip(0, (1 << _BITS) - 1)), pa.binary())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, v = b.column("id").to_pylist(), b.column("v").flatten().to_numpy().reshape(-1, dims)
            cuts = range(0, len(ids), VECTORS_A_BLOCK)
            parts = [v[i:i + VECTORS_A_BLOCK] for i in cuts]
            yield pa.RecordBatch.from_pydict({
                "ids": pa.array([ids[i:i + VECTORS_A_BLOCK] for i in cuts], pa.list_(pa.int64())),
                "vectors": pa.array([_pack(p) for p in parts], pa.binary()),
                "low": pa.array([p.min(axis=0) for p in parts], pa.list_(pa.int64())), "high": pa.array([p.max(axis=0) for p in parts], pa.list_(pa.int64()))})

    place = [F.col("key"), F.xxhash64("id")]
    ordered = rows.withColumn("key", key("v")).repartitionByRange(*place).sortWithinPartitions(*place)
    ordered.select("id", "v").mapInArrow(pack, "ids array<long>, vectors binary, low array<long>, high array<long>").write.parquet(path)


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[list, np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, vectors, centroid numbers, squared distances) of each block."""
    for i in range(batch.num_rows):
        block = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
        width = len(block["vectors"]) // (len(block["ids"]) * centroids.shape[1])
        v = np.frombuffer(block["vectors"], f"<i{width}").reshape(-1, centroids.shape[1])
        there = rivals(np.array(block["low"]), np.array(block["high"]), centroids)
        near, squares = nearest(v, centroids[there])
        yield block["ids"], v, there[near], squares


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after a round: floor(sum / count) of each one's vectors. Tasks return one row of sums for each centroid."""
    k, dims = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((k, dims), object), np.zeros(k, np.int64)
        for b in batches:
            for _, v, near, _ in _assigned(b, centroids):
                member = near == np.arange(k)[:, None]
                [whole] = _numbers(v)
                for c in np.flatnonzero(member.any(axis=1)):
                    total[c] += np.array([int(x) for x in whole[member[c]].sum(axis=0)], object)
                count += member.sum(axis=1)
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(used, pa.int32()), "n": pa.array(count[used]),
                                          "total": pa.array([[Decimal(x) for x in total[c]] for c in used], pa.list_(pa.decimal128(38, 0)))})

    parts = blocks.mapInArrow(sums, "cluster int, n long, total array<decimal(38,0)>")
    found = parts.select("cluster", "n", F.posexplode("total").alias("at", "x")).groupBy("cluster", "at").agg(F.sum("x").alias("x"), F.sum("n").alias("n"))
    moved = centroids.copy()
    for r in found.collect():  # one row for each component of each centroid
        moved[r["cluster"], r["at"]] = int(r["x"]) // r["n"]
    return moved


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64, seed: int = 1, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid) for each vector of ``dims`` components.

    Components become floor(scale * x). The first centroids are the ``k`` vectors whose id has the smallest
    sha256 after ``seed``; each round assigns all vectors to the nearest centroid by squared distance, the
    smaller number on ties, and moves every centroid that has vectors to the floor of their mean.
    ``cluster_inertia`` and ``inertia`` sum the distances over a cluster and over all. Vectors that are null,
    hold null or non-finite components or have another length take no part. A row stored twice counts
    twice; null ids are kept and never start a centroid while others can. With fewer than ``k`` vectors there are fewer clusters; none
    give an empty result. Distances beyond 64 bits are held at the limit. Other columns are not read.
    """
    rows = _wholes(vectors, dims, scale, id_col, vector_col)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    centroids = np.array([r["v"] for r in rows.orderBy(order.asc_nulls_last(), "v").limit(k).collect()], np.int64).reshape(-1, dims)
    path, schema = new_output_path(vectors.sparkSession, "vector-blocks"), "id long, cluster int, distance long"
    write_blocks(rows, path, dims)
    blocks = vectors.sparkSession.read.parquet(path)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(blocks, centroids)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for ids, _, near, squares in _assigned(b, centroids):
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(near, pa.int32()),
                                                  pa.array([min(int(s), _MOST) for s in squares], pa.int64())], ["id", "cluster", "distance"])

    found = cut_lineage(blocks.mapInArrow(label, schema))
    inertia = {r["cluster"]: int(r["s"]) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("s")).collect()}
    total = min(sum(inertia.values()), _MOST)
    each = vectors.sparkSession.createDataFrame([(c, min(s, _MOST), total, centroids[c].tolist()) for c, s in inertia.items()],
                                                "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(each), "cluster").select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def centroid_text(centroid: Column) -> Column:
    """A centroid's components as decimal numbers joined by commas."""
    return F.concat_ws(",", centroid.cast("array<string>"))
