"""Hand-worked cases: pooling before dividing, 0/0, smoothing and ties, checkpoint choice, the
last-epoch rule and scalar helpers. The step, metric, run and checkpoint rows in these tests are
made up for the tests."""

import math

from voxelframe.functions import round_half_even, warmup_lr
from voxelframe.sources.tables import SCHEMAS


def _val_steps(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["val_steps"])


def test_scalar_helpers(spark):
    df = spark.createDataFrame([(0,), (50,), (100,), (150,)], "step long")
    assert [r.lr for r in df.select(warmup_lr("step").alias("lr")).collect()] == [0.0, 1e-4, 2e-4, 2e-4]
    halves = spark.createDataFrame([(0.125,), (0.375,), (2.5,), (float("nan"),)], "x double")
    got = [r.y for r in halves.select(round_half_even("x", 2).alias("y")).collect()]
    assert got[:2] == [0.12, 0.38] and math.isnan(got[3])
    assert halves.select(round_half_even("x", 0).alias("y")).collect()[2].y == 2.0
