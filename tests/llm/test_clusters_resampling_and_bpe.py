"""Clustering, resampling and byte-level BPE against brute force. All vectors and texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from voxelframe.llm import prefix_bpe, queries, target_resampling, zone_clusters

NAN, INF = float("nan"), float("inf")


def slow_clusters(rows, k, rounds, dims, seed=1):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted((r for r in kept if r[0] is not None), key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    c = [v for _, v in first[:k]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, x)), j) for j, x in enumerate(c))
    for _ in range(rounds):
        mine = [[v for _, v in kept if near(v)[1] == j] for j in range(len(c))]
        c = [[sum(x) // len(m) for x in zip(*m)] if m else x for m, x in zip(mine, c)]
    return sorted(((i, near(v)[1], near(v)[0], c[near(v)[1]]) for i, v in kept), key=repr)


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_clusters_equal_plain_rounds_over_all_centroids(spark, monkeypatch, scale):
    monkeypatch.setattr(zone_clusters, "VECTORS_A_BLOCK", 8)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 4)) * 3
    vectors = [(centres[i % 5] + rng.normal(size=4) * 0.1) * scale for i in range(120)] + [centres[0] * scale] * 60
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [1.0, 2.0]), (902, [NAN, 0.0, 0.0, 0.0]), (903, [None, 0.0, 0.0, 0.0]), (904, [INF, 0.0, 0.0, 0.0]), (905, [0.0] * 4), (905, [0.0] * 4), (None, [1.0] * 4)]
    df = spark.createDataFrame([(i, v, 7) for i, v in rows], "vec_id long, embedding array<double>, cluster int")
    got = zone_clusters.cluster(df, 6, 3, 4).collect()
    assert sorted(((r["vec_id"], r["cluster"], r["distance"], r["centroid"]) for r in got), key=repr) == slow_clusters(rows, 6, 3, 4)
    assert {r["inertia"] for r in got} == {sum(r["distance"] for r in got)}
    assert all(r["cluster_inertia"] == sum(x["distance"] for x in got if x["cluster"] == r["cluster"]) for r in got)


def test_no_vectors_give_no_clusters_and_few_give_few(spark):
    df = spark.createDataFrame([(1, [0.5, 0.5]), (2, [9.0, 9.0])], "vec_id long, embedding array<float>")
    assert zone_clusters.cluster(df.limit(0), 3, 2, 2).collect() == []
    assert sorted((r["vec_id"], r["distance"]) for r in zone_clusters.cluster(df, 3, 2, 2).collect()) == [(1, 0), (2, 0)]


def test_boxes_leave_out_only_centroids_that_cannot_win():
    rng = np.random.default_rng(1)
    left_out = 0
    for _ in range(200):
        c = rng.integers(-50, 50, (8, 3))
        box = rng.integers(-60, 60, 3) + rng.integers(0, 12, (40, 3))
        there = zone_clusters.rivals(box.min(axis=0), box.max(axis=0), c)
        near = ((box[:, None] - c[None]) ** 2).sum(axis=2)
        assert set(near.argmin(axis=1)) <= set(there)
        left_out += 8 - len(there)
    assert left_out > 800


def test_hilbert_neighbours_touch():
    grid = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    order = sorted(range(512), key=zone_clusters.hilbert_keys(grid, 3).__getitem__)
    assert (np.abs(np.diff(grid[order], axis=0)).sum(axis=1) == 1).all()


TEXTS = [None, "", " ,.", "One two 2 THREE", "é漢 ÉÉ x_y-z\x00a", "word " * 5000, *(" ".join(random.Random(i).choices("alpha beta gamma delta eps Zeta ETA 12 é".split(), k=15 + i % 20)) for i in range(150))]


def slow_resample(docs, target, percent, least, buckets, longest, seed):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    s, t = (np.bincount([b for x in texts for b in features(x)], minlength=buckets) for texts in ([d for _, d in docs], target))
    gain = [math.floor(1000 * math.log((b + 1) * (s.sum() + buckets) / ((a + 1) * (t.sum() + buckets)))) for a, b in zip(s, t)]
    out = []
    for i, text in docs:
        f = features(text)
        h = int(hashlib.sha256(f"{seed}:{'null' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        out.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r in out if r[1] >= least), key=lambda r: (-r[3], r[0] is not None, r[0]))
    for rank, r in enumerate(able[:len(able) * percent // 100], 1):
        r[4] = rank
    return sorted(map(tuple, out), key=repr)


@pytest.mark.parametrize("percent,longest,pivots", [(10, 1, 32), (70, 3, 1), (100, 2, 2), (0, 1, 32)])
def test_resampling_draws_the_highest_scores(spark, monkeypatch, percent, longest, pivots):
    monkeypatch.setattr(target_resampling, "PIVOTS", pivots)
    rows = [*enumerate(TEXTS), (None, "alpha " * 30), (3, "beta " * 40), (3, "beta " * 40), (3, "beta " * 40)]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, score string")
    target = ["alpha alpha beta", None, "unseen ALPHA"]
    got = target_resampling.resample(df, spark.createDataFrame([(t,) for t in target], "text string"), percent, 20, 97, longest, 5)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=repr) == slow_resample(rows, target, percent, 20, 97, longest, 5)


def test_resampling_an_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert target_resampling.resample(df, df).collect() == []


PARTS = ["a", "b", "e", "t", "h", "th", "ing", "  ", " ", "\n", "'s", "'re", "'", "1", "23", "!", "é", "漢", "🙂", " ", "\x00", "aaaa", "-----", "՘", "꟎"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def bpe(request):
    encoder = prefix_bpe.Encoder(prefix_bpe.read_ranks(name=request.param))
    return encoder, tiktoken.Encoding("own", pat_str=prefix_bpe.PATTERN, mergeable_ranks=encoder.vocabulary.ranks, special_tokens={})


def test_ids_equal_the_library(bpe):
    encoder, library = bpe
    pick = random.Random(1)
    texts = ["".join(pick.choices(PARTS, k=pick.randint(0, 30))) for _ in range(5000)] + ["a" * 3000, "x" + " " * 500, "<|endoftext|>"]
    ends, ids = encoder(pa.array(texts))
    for t, a, b in zip(texts, [0, *ends], ends):
        assert ids[a:b].tolist() == library.encode_ordinary(t), t
        assert encoder.decode(ids[a:b]) == t.encode()


def test_edits_and_appends_equal_encoding_anew(bpe):
    encoder, library = bpe
    pick = random.Random(2)
    for _ in range(1000):
        text = prefix_bpe.EditedText(encoder, "".join(pick.choices(PARTS, k=pick.randint(0, 20))))
        for _ in range(4):
            a = pick.randint(0, len(text.text))
            b, new = pick.randint(a, min(len(text.text), a + 4)), "".join(pick.choices(PARTS, k=pick.randint(0, 3)))
            want = text.text[:a] + new + text.text[b:]
            text.replace(a, b, new)
            assert text.text == want and text.ids() == library.encode_ordinary(want), (want, a, b, new)
        text.append("ing")
        assert text.ids() == library.encode_ordinary(text.text)


def test_a_vocabulary_with_tokens_that_no_merge_makes():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"xyz": 257, b"abab": 258, b"ba": 259}
    library = tiktoken.Encoding("made_up", pat_str=prefix_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    table = prefix_bpe.Vocabulary(ranks)
    for text in ("abab", "ababab", "bababa", "wxyz", "aab", "abba"):
        assert prefix_bpe.Piece(table, text.encode()).ids() == library.encode_ordinary(text)


def test_encoding_a_table_keeps_every_row(spark):
    df = spark.createDataFrame([(1, None, 0), (2, "", 0), (2, "", 0), (None, "two words", 0)], "doc_id long, text string, ids int")
    ranks = prefix_bpe.read_ranks()
    got = prefix_bpe.encode(df, ranks).withColumn("back", prefix_bpe.decoded(F.col("ids"), ranks).cast("string")).collect()
    assert sorted((r["doc_id"] or 0, r["back"]) for r in got) == [(0, "two words"), (1, ""), (2, ""), (2, "")]


def test_whole_tables(spark, data_dir):
    root = str(data_dir / "sf0.001")
    docs = [tuple(r) for r in queries.read(spark, root, "documents").select("doc_id", "text").collect()]
    target = [r[0] for r in queries.read(spark, root, "benchmark").select("text").collect()]
    assert sorted(map(tuple, queries.benchmark_like_documents(spark, root).collect()), key=repr) == slow_resample(docs, target, 10, 20, 10_000, 1, 2024)
    vectors = [tuple(r) for r in queries.read(spark, root, "embeddings").select("vec_id", "embedding").collect()]
    sha = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    want = [(i, c, d, sha(x)) for i, c, d, x in slow_clusters(vectors, 16, 3, 64)]
    assert sorted(((r["vec_id"], r["cluster"], r["distance"], r["centroid_sha256"]) for r in queries.vector_clusters(spark, root).collect()), key=repr) == sorted(want, key=repr)
    ranks = prefix_bpe.Encoder(prefix_bpe.read_ranks()).vocabulary.ranks
    library = tiktoken.Encoding("own", pat_str=prefix_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = {i: np.array(library.encode_ordinary(t or ""), "<u4") for i, t in docs}
    texts = dict(docs)
    for r in queries.document_byte_tokens(spark, root).collect():
        assert r["n_tokens"] == len(ids[r["doc_id"]]) and r["ids_sha256"] == hashlib.sha256(ids[r["doc_id"]].tobytes()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256((texts[r["doc_id"]] or "").encode()).hexdigest()
