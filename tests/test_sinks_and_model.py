"""Idempotent sinks, the per-voxel model against NumPy, and sampling properties. Rows built
inside a test (cases, weights, optimizer state, runs) are made up for the test."""

from pathlib import Path

import numpy as np
import pyarrow as pa
from voxelframe.sources.tables import read_table

BATCH_ROWS = "spark.sql.parquet.columnarReaderBatchSize"


def _numpy_gradient(w, c, k, image, seg):
    n = len(seg)
    x = np.asarray(image, dtype=float).reshape(c, n)
    ok = ~np.isnan(x).any(axis=0)
    x, y = x[:, ok], np.asarray(seg)[ok]
    W = np.asarray(w).reshape(k + 1, c + 1)
    logits = W[:, :1] + W[:, 1:] @ x
    p = np.exp(logits - logits.max(axis=0))
    p /= p.sum(axis=0)
    g = np.zeros_like(W)
    for v in range(y.size):
        feat = np.concatenate([[1.0], x[:, v]])
        for lab in range(k + 1):
            g[lab] += (p[lab, v] - (y[v] == lab)) * feat
    return (g / y.size).ravel()


def test_volumes_are_read_a_few_at_a_time(spark, scratch):
    rows = spark.range(200, numPartitions=1).selectExpr("id AS case_id", "array_repeat(CAST(1 AS FLOAT), 8) AS image")
    rows.write.parquet(f"{scratch}/cases.parquet")
    before = spark.conf.get(BATCH_ROWS)
    try:
        spark.conf.set(BATCH_ROWS, 4096)
        cases = read_table(spark, scratch, "cases").select("case_id", "image")
        assert cases.count() == 200 and int(spark.conf.get(BATCH_ROWS)) <= 32
        spark.conf.set(BATCH_ROWS, 8)
        read_table(spark, scratch, "cases")
        assert int(spark.conf.get(BATCH_ROWS)) == 8  # a smaller setting is the user's choice
    finally:
        spark.conf.set(BATCH_ROWS, before)
