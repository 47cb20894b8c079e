"""Column expressions shared by the operators."""

from clientlens.functions.expressions import (
    METRIC_SCALES,
    clip,
    exact_mean,
    exact_sum,
    ln1p,
    round_half_even,
    safe_divide,
    snapshot_literal,
    type_key,
    whole_days,
)

__all__ = [
    "METRIC_SCALES",
    "clip",
    "exact_mean",
    "exact_sum",
    "ln1p",
    "round_half_even",
    "safe_divide",
    "snapshot_literal",
    "type_key",
    "whole_days",
]
