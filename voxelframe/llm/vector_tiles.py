"""Nearest vectors by tiles: blocks of queries against blocks of candidates.

Both sides are dealt into blocks of bounded size, every pair of blocks that must meet is one group
of a cogrouped Arrow function, and each group returns the best few candidates of each of its
queries. The lists of one query are then merged as a tree, a bounded number of lists at a time.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CANDIDATES_A_TILE = 16384
QUERIES_A_BLOCK = 4096
LISTS_MERGED_AT_ONCE = 16
_QUERIES_AT_ONCE = 256

Select = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vector: Column) -> Column:
    """True for a vector with components, none of them null, NaN or infinite."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))), F.lit(False))


def _matrices(ids: pa.ChunkedArray, lists: pa.ChunkedArray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors as doubles, by the vectors' length, in ascending order of id."""
    ids, lists = ids.to_numpy(), lists.combine_chunks()
    widths = np.diff(lists.offsets.to_numpy())
    starts, flat = lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py(), lists.flatten().to_numpy(zero_copy_only=False)
    out = {}
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        rows = rows[np.argsort(ids[rows], kind="stable")]
        out[int(width)] = ids[rows], flat[starts[rows][:, None] + np.arange(width)].astype(np.float64)
    return out


def _tiles(df: DataFrame, size: int) -> dict[int, int]:
    """How many blocks each part needs; parts are few."""
    return {r["part"]: -(-r["count"] // size) for r in df.groupBy("part").count().collect()}


def top_of_parts(queries: DataFrame, candidates: DataFrame, k: int, select: Select, score_type: str) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best candidates among those of each query's parts.

    Both sides have columns id, vector and part, a small non-negative integer; a candidate is in one
    part, a query in any number. ``select`` gets query ids and vectors, candidate ids and vectors
    and k, and returns query ids, candidate ids and scores of at least the best k. Vectors meet only
    those of their own length. A query never meets candidates with its own id. Ties go to the
    smaller id. A part may hold any share of the rows, since its blocks are bounded.
    """
    tiles, blocks = _tiles(candidates, CANDIDATES_A_TILE), _tiles(queries, QUERIES_A_BLOCK)
    n = max([0, *tiles, *blocks]) + 1
    count = lambda of: F.element_at(F.array(*(F.lit(of.get(i, 0)) for i in range(n))), F.col("part") + 1)
    dealt = lambda of, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.greatest(count(of), F.lit(1))).cast("int")
    every = lambda of, name: F.explode(F.when(count(of) > 0, F.sequence(F.lit(0), count(of) - 1))).alias(name)
    left = queries.select("id", "vector", "part", dealt(blocks, 1).alias("block"), every(tiles, "tile"))
    right = candidates.select("id", "vector", "part", dealt(tiles, 2).alias("tile"), every(blocks, "block"))
    right = right.select(*(F.col(c).alias(f"c_{c}") for c in right.columns))  # both sides may share columns of one table
    before = [sum(tiles.get(i, 0) for i in range(part)) for part in range(n)]
    fields = pa.schema([("query_id", pa.int64()), ("list", pa.int64()), ("vec_id", pa.int64()),
                        ("score", pa.int64() if score_type == "long" else pa.float64())])

    def search(key: tuple[pa.Scalar, ...], q: pa.Table, c: pa.Table) -> pa.Table:
        if not (q.num_rows and c.num_rows):
            return fields.empty_table()
        found, there = [], _matrices(c["c_id"], c["c_vector"])
        for width, (ids, vectors) in _matrices(q["id"], q["vector"]).items():
            if width not in there:
                continue
            for i in range(0, len(ids), _QUERIES_AT_ONCE):
                found.append(select(ids[i:i + _QUERIES_AT_ONCE], vectors[i:i + _QUERIES_AT_ONCE], *there[width], k))
        if not found:
            return fields.empty_table()
        a, b, s = (np.concatenate(x) for x in zip(*found))
        return pa.table([a, np.full(len(a), before[key[0].as_py()] + key[1].as_py()), b, s], schema=fields)

    keys = ["part", "tile", "block"]
    lists = left.groupBy(*keys).cogroup(right.groupBy(*(f"c_{k}" for k in keys))).applyInArrow(
        search, f"query_id long, list long, vec_id long, score {score_type}")
    return merge_lists(lists, k, sum(tiles.values()))


def merge_lists(lists: DataFrame, k: int, count: int) -> DataFrame:
    """The best ``k`` rows of each query over its ``count`` lists, merged as a tree."""
    order = [F.desc("score"), F.asc("vec_id")]
    while count > LISTS_MERGED_AT_ONCE:
        count = -(-count // LISTS_MERGED_AT_ONCE)
        lists = lists.withColumn("list", F.floor(F.col("list") / LISTS_MERGED_AT_ONCE))
        lists = lists.withColumn("rank", F.row_number().over(Window.partitionBy("query_id", "list").orderBy(*order))).filter(F.col("rank") <= k).drop("rank")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return lists.withColumn("rank", best).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_columns(keys: np.ndarray, k: int) -> np.ndarray:
    """Column numbers of the ``k`` largest keys of each row, in no order."""
    k = min(k, keys.shape[1])
    return np.argpartition(keys, keys.shape[1] - k, axis=1)[:, keys.shape[1] - k:]
