"""Column expressions used across the jobs; all are native Spark expressions."""

from cadence.functions.columns import (
    elapsed_days,
    is_incomplete,
    missing_volume,
    one_hot,
    pad_sequence,
    period_number,
    to_timesteps,
    volume_class,
)

__all__ = [
    "elapsed_days",
    "is_incomplete",
    "missing_volume",
    "one_hot",
    "pad_sequence",
    "period_number",
    "to_timesteps",
    "volume_class",
]
