"""Scalar column expressions: rounding, percentages, dates, flags and JSON fields."""

from chartshare.functions.expressions import (
    clamp_non_negative,
    exact_sum,
    first_barcode,
    is_current_flag,
    null_safe_changed,
    primary_artist,
    release_age_bucket,
    release_date_fallback,
    round_half_away,
    safe_percent,
)

__all__ = [
    "clamp_non_negative",
    "exact_sum",
    "first_barcode",
    "is_current_flag",
    "null_safe_changed",
    "primary_artist",
    "release_age_bucket",
    "release_date_fallback",
    "round_half_away",
    "safe_percent",
]
