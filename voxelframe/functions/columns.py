"""Scalar column helpers.

Training constants of the trainer's optimizer configuration (AdamW with linear warm-up and
gradient clipping): peak learning rate 2e-4 reached after 100 warm-up steps, betas 0.9 and
0.999, epsilon 1e-8, clipping at a global L2 norm of 0.3.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LR_PEAK = 2e-4
WARMUP_STEPS = 100
ADAMW_BETA1 = 0.9
ADAMW_BETA2 = 0.999
ADAMW_EPS = 1e-8
CLIP_NORM = 0.3


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def round_half_even(x, n: int) -> Column:
    """Round to ``n`` decimals, halves to even, like ``numpy.round``.

    ``rint`` on the scaled value matches NumPy on half-way cases where ``round`` (half up)
    and ``bround`` (decimal) do not. NaN stays NaN.
    """
    s = float(10 ** n)
    return F.rint(_c(x) * F.lit(s)) / F.lit(s)


def seconds_between(start, end) -> Column:
    """Elapsed seconds from ``start`` to ``end`` (timestamps) as a double, to the microsecond."""
    return F.expr(f"timestampdiff(MICROSECOND, {_sql(start)}, {_sql(end)})").cast("double") / F.lit(1e6)


def _sql(x) -> str:
    if isinstance(x, str):
        return f"`{x}`"
    raise TypeError("seconds_between takes column names")


def is_finite(x) -> Column:
    """True for a finite double, false for NaN or +-infinity, NULL for NULL."""
    c = _c(x)
    return ~(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))))


def nan_to_null(x) -> Column:
    """NaN becomes NULL (Spark orders NaN above every number, so it must not reach a max)."""
    c = _c(x)
    return F.when(~F.isnan(c), c)


def warmup_lr(step, peak: float = LR_PEAK, warmup: int = WARMUP_STEPS) -> Column:
    """Learning rate at optimizer ``step``: linear from 0 to ``peak`` over ``warmup`` steps, then flat."""
    return F.lit(peak) * F.least(_c(step).cast("double") / F.lit(float(warmup)), F.lit(1.0))


def portable_hash(seed, *cols) -> Column:
    """Repeatable 32-bit non-negative hash of a seed and columns.

    Uses the first 8 hex digits of the MD5 of the ':'-joined values, so it is the same on
    every engine and partitioning.
    """
    parts = [F.lit(str(seed))] + [_c(c).cast("string") for c in cols]
    return F.conv(F.substring(F.md5(F.concat_ws(":", *parts)), 1, 8), 16, 10).cast("bigint")
