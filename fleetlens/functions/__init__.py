"""Shared Column expressions used by the reports."""

from fleetlens.functions.columns import (
    concat_skip_null,
    dedup,
    first_chars,
    hour_start,
    round_half_up,
    round_ratio,
)

__all__ = [
    "concat_skip_null",
    "dedup",
    "first_chars",
    "hour_start",
    "round_half_up",
    "round_ratio",
]
