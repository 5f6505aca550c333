"""Column helpers shared by the operators."""

from voxelframe.functions.columns import (
    ADAMW_BETA1,
    ADAMW_BETA2,
    ADAMW_EPS,
    CLIP_NORM,
    LR_PEAK,
    WARMUP_STEPS,
    is_finite,
    nan_to_null,
    portable_hash,
    round_half_even,
    seconds_between,
    warmup_lr,
)

__all__ = [
    "ADAMW_BETA1", "ADAMW_BETA2", "ADAMW_EPS", "CLIP_NORM", "LR_PEAK", "WARMUP_STEPS",
    "is_finite", "nan_to_null", "portable_hash", "round_half_even", "seconds_between", "warmup_lr",
]
