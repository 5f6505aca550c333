"""Vector searches against brute force, with odd vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from voxelframe.llm import exact_search, learned_partitions, vector_tiles


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, id string, part int")


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    rows = [list(map(float, v)) for v in rng.standard_normal((300, 8))]
    rows[20], rows[21], rows[22], rows[23], rows[24] = None, [1.0] * 7 + [None], [float("nan")] * 8, [float("inf")] * 8, [0.0] * 8
    for i in range(100, 180):
        rows[i] = rows[40]
    return [*rows, [], [1.0, 2.0], [2.0, 1.0]]


@pytest.fixture()
def small_tiles(monkeypatch):
    monkeypatch.setattr(vector_tiles, "CANDIDATES_A_TILE", 8)
    monkeypatch.setattr(vector_tiles, "QUERIES_A_BLOCK", 10)


def brute(vectors, every, k, score, usable):
    rows = {i: np.float32(v).astype(float) for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and usable(v)}
    return {(q, r + 1): (i, s) for q in rows if q % every == 0
            for r, (s, i) in enumerate(sorted(((score(rows[q], rows[i]), i) for i in rows if i != q and len(rows[i]) == len(rows[q])), key=lambda x: (-x[0], x[1]))[:k])}


def test_exact_search_equals_brute_force(spark, vectors, small_tiles):
    got = exact_search.top_inner_products(table(spark, vectors), F.col("vec_id") % 20 == 0, 7).collect()
    want = brute(vectors, 20, 7, lambda a, b: int(np.floor(64 * a) @ np.floor(64 * b)), lambda v: True)
    assert {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in got} == want


def test_huge_components_and_no_rows(spark):
    rows = table(spark, [[3e38, 1.0], [3e38, 2.0], [-3e38, 0.0]])
    got = exact_search.top_inner_products(rows, F.lit(True), 5).collect()
    assert len(got) == 6 and {r["score"] for r in got if r["rank"] == 1 and r["query_id"] < 2} == {2 ** 63 - 1}
    assert exact_search.top_inner_products(rows.limit(0), F.lit(True), 5).count() == 0
    assert learned_partitions.nearest_by_cosine(rows.limit(0), F.lit(True), 5).count() == 0


def test_nearest_by_cosine_finds_most_and_scores_exactly(spark, vectors, small_tiles):
    got = learned_partitions.nearest_by_cosine(table(spark, vectors), F.col("vec_id") % 4 == 0, 5).collect()
    cosine = lambda a, b: float((a * b).sum() / (np.linalg.norm(a) * np.linalg.norm(b)))
    want = brute(vectors, 4, 5, cosine, any)
    assert {r["query_id"] for r in got} == {q for q, _ in want}
    hits = {(r["query_id"], r["vec_id"]) for r in got} & {(q, i) for (q, _), (i, _) in want.items()}
    assert len(hits) >= 0.9 * len(want)
    exact = {(q, i): s for (q, _), (i, s) in want.items()}
    assert all(abs(r["score"] - exact[r["query_id"], r["vec_id"]]) < 1e-12 for r in got if (r["query_id"], r["vec_id"]) in exact)
    ties = [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == 40]
    assert ties == [100, 101, 102, 103, 104]


def test_partitions_are_balanced():
    graph = learned_partitions.neighbour_graph(learned_partitions._unit(np.random.default_rng(0).standard_normal((500, 6))), 5)
    sizes = np.bincount(learned_partitions.balanced_partitions(graph, 3, np.random.default_rng(0)))
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 3
