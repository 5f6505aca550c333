"""Exact top-k search by integer inner product."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxelframe.llm.vector_tiles import best_columns, top_of_parts, usable


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact: in doubles while every sum fits in 53 bits, else in Python integers,
    of which those beyond 64 bits are held at the limit."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2.0 ** 53:
        return (a @ b.T).astype(np.int64)
    whole = np.array([[int(x) for x in r] for r in a], object) @ np.array([[int(x) for x in r] for r in b], object).T
    return np.clip(whole, -2 ** 63, 2 ** 63 - 1).astype(np.int64)


def _select_by(scale: int):
    def select(query_ids, queries, ids, vectors, k):
        scores = _products(*(np.nan_to_num(np.floor(x * scale)) for x in (queries, vectors)))
        n = len(ids)
        own = query_ids[:, None] == ids[None, :]
        if np.abs(scores).max(initial=0) < 2 ** 62 // n:  # one number holds the score, then the smaller id
            keys = scores * n + np.arange(n - 1, -1, -1)
            keys[own] = np.iinfo(np.int64).min
            best = best_columns(keys, k)
        else:
            best = np.stack([np.lexsort((ids, ~r, o))[:k] for r, o in zip(scores, own)])
        keep = ~np.take_along_axis(own, best, 1)
        row = np.broadcast_to(np.arange(len(query_ids))[:, None], best.shape)[keep]
        return query_ids[row], ids[best[keep]], scores[row, best[keep]]
    return select


def top_inner_products(vectors: DataFrame, is_query: Column, k: int, scale: int = 64, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` largest inner products with all other rows.

    Components become floor(scale * x) and scores are exact integers; ties go to the smaller id.
    ``is_query`` is a condition on the rows. Null vectors and vectors with null or non-finite
    components take no part; vectors meet those of their own length; no row meets one with its own
    id; a candidate row stored twice is found twice; other columns are not read.
    """
    rows = vectors.filter(usable(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.lit(0).alias("part"), is_query.alias("asks"))
    queries = rows.filter("asks").groupBy("id").agg(F.min("vector").alias("vector"), F.min("part").alias("part"))
    return top_of_parts(queries, rows.drop("asks"), k, _select_by(scale), "long")
