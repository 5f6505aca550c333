"""Approximate nearest neighbours over learned partitions.

A neighbour graph of a bounded sample is cut into balanced partitions; a softmax classifier learns
in which partitions a vector's neighbours lie. It files every vector under its most probable
partition and sends each query to as many of its most probable ones as the sample needs for the
wanted recall. Found candidates are ranked by their exact cosine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxelframe.llm.vector_tiles import top_of_parts, usable

_BATCH = 65536


@dataclass(frozen=True)
class Router:
    """Classifier weights by vector length, and how many partitions a query visits."""
    weights: dict[int, np.ndarray]
    visits: int

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """Partitions of each unit vector, most probable first."""
        w = self.weights.get(vectors.shape[1])
        return np.zeros((len(vectors), 1), int) if w is None else np.argsort(-(vectors @ w[:-1] + w[-1]), axis=1, kind="stable")


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of the ``k`` nearest other rows by cosine."""
    k, out = min(k, len(vectors) - 1), []
    for i in range(0, len(vectors), 1024):
        s = vectors[i:i + 1024] @ vectors.T
        s[np.arange(len(s)), np.arange(i, i + len(s))] = -np.inf
        top = np.argpartition(-s, k - 1, axis=1)[:, :k]
        out.append(np.take_along_axis(top, np.argsort(-np.take_along_axis(s, top, 1), axis=1), 1))
    return np.concatenate(out)


def balanced_partitions(graph: np.ndarray, halvings: int, rng: np.random.Generator) -> np.ndarray:
    """2^halvings partitions of equal size that cut few edges: every part is halved at the median of
    a smooth function on its own edges, found by power iteration."""
    n = len(graph)
    part, source = np.zeros(n, int), np.repeat(np.arange(n), graph.shape[1])
    for _ in range(halvings):
        inside = part[source] == part[graph.ravel()]
        a, b = source[inside], graph.ravel()[inside]
        degree, size = 1 + np.bincount(a, minlength=n) + np.bincount(b, minlength=n), np.bincount(part)
        x = rng.standard_normal(n)
        for _ in range(50):
            x = (x + np.bincount(a, x[b], n) + np.bincount(b, x[a], n)) / degree
            x -= (np.bincount(part, x) / size)[part]
            x /= np.sqrt(np.bincount(part, x * x) / size)[part] + 1e-300
        order = np.lexsort((x, part))
        place = np.arange(n) - (np.cumsum(size) - size)[part[order]]
        part[order] = 2 * part[order] + (place >= (size[part[order]] + 1) // 2)
    return part


def _classifier(vectors: np.ndarray, targets: np.ndarray, steps: int = 200, rate: float = 0.1) -> np.ndarray:
    """Softmax regression on soft targets by Adam; the last row holds the intercepts."""
    x = np.c_[vectors, np.ones(len(vectors))]
    w = np.zeros((x.shape[1], targets.shape[1]))
    m, v = w.copy(), w.copy()
    for t in range(1, steps + 1):
        z = x @ w
        p = np.exp(z - z.max(axis=1, keepdims=True))
        g = x.T @ (p / p.sum(axis=1, keepdims=True) - targets) / len(x)
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-8)
    return w


def fit_router(sample: np.ndarray, halvings: int = 5, neighbours: int = 10, k: int = 5, recall: float = 0.95,
               seed: int = 0) -> Router:
    """Learn partitions from a sample of vectors; too small a sample gives one partition."""
    sample = np.unique(_unit(sample), axis=0)
    halvings = min(halvings, int(np.log2(max(1, len(sample) // 32))))
    if halvings < 1:
        return Router({}, 1)
    graph = neighbour_graph(sample, neighbours)
    part = balanced_partitions(graph, halvings, np.random.default_rng(seed))
    near = np.eye(1 << halvings)[np.c_[part, part[graph]]].mean(axis=1)
    router = Router({sample.shape[1]: _classifier(sample, near)}, 1)
    order = router.order(sample)
    turn = np.argsort(order, axis=1)[np.arange(len(sample))[:, None], order[:, 0][graph[:, :k]]]
    found = np.cumsum(np.bincount(turn.ravel(), minlength=1 << halvings)) / turn.size
    return Router(router.weights, int(np.searchsorted(found, recall)) + 1)


def _select(query_ids, queries, ids, vectors, k):
    """Candidates that may be among the best k by cosine, with their cosines by one formula for every pair."""
    lengths, own = (np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)), query_ids[:, None] == ids[None, :]
    rough = (queries / lengths[0][:, None]) @ (vectors / lengths[1][:, None]).T
    rough[own] = -np.inf
    k = min(k, len(ids))
    row, col = np.nonzero((rough >= np.partition(rough, -k, axis=1)[:, -k:].min(axis=1, keepdims=True) - 1e-9) & ~own)
    exact = np.concatenate([np.zeros(0), *((queries[r] * vectors[c]).sum(axis=1) / (lengths[0][r] * lengths[1][c]) for r, c in (
        (row[i:i + _BATCH], col[i:i + _BATCH]) for i in range(0, len(row), _BATCH)))])
    order = np.lexsort((ids[col], -exact, row))
    row, col, exact = row[order], col[order], exact[order]
    first = np.arange(len(row)) - np.searchsorted(row, row) < k
    return query_ids[row[first]], ids[col[first]], exact[first]


def nearest_by_cosine(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
                      sample_rows: int = 8192, recall: float = 0.95) -> DataFrame:
    """(query_id, rank, vec_id, score): about each query's ``k`` nearest other rows by cosine.

    The partitions are learned from about ``sample_rows`` rows, chosen by a hash of their id; every
    row is then indexed. ``is_query`` is a condition on the rows. Null and zero vectors and those
    with null or non-finite components take no part; vectors meet those of their own length; no row
    meets one with its own id; a candidate row stored twice is found twice; ties go to the smaller
    id. Other columns are not read. An empty table gives an empty result.
    """
    rows = vectors.filter(usable(F.col(vector_col)) & F.exists(vector_col, lambda x: x != 0)).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks"))
    share = sample_rows / max(1, rows.count())
    sample = rows.filter(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30))).select("vector").toPandas()["vector"]
    common = sample.map(len).mode()
    router = fit_router(np.array([list(v) for v in sample if len(v) == common[0]], float), k=k, recall=recall) if len(sample) else Router({}, 1)

    def partitions(visits: int) -> Column:
        @F.pandas_udf("array<int>")
        def route(column: pd.Series) -> pd.Series:
            out = np.empty(len(column), object)
            lengths = column.map(len).to_numpy()
            for n in np.unique(lengths):
                at = np.flatnonzero(lengths == n)
                out[at] = [*router.order(_unit(np.stack(column.iloc[at]).astype(float)))[:, :visits].astype(np.int32)] or None
            return pd.Series(out)
        return route("vector")

    candidates = rows.select("id", "vector", F.element_at(partitions(1), 1).alias("part"))
    queries = rows.filter("asks").groupBy("id").agg(F.min("vector").alias("vector")).select(
        "id", "vector", F.explode(partitions(router.visits)).alias("part"))
    return top_of_parts(queries, candidates, k, _select, "double")
