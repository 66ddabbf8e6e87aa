"""Business parameters of the share and album jobs, gathered in one frozen record."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Parameters that define the published numbers.

    The values are business rules of the chart: how long a week keeps building after
    it ends, when a release stops being current, how many song sales make an album,
    and how the seasonal forecast blends this year's level with last year's shape.
    """

    # Facts of a week keep arriving for two days after it ends.
    availability_lag_days: int = 2
    # A release is "current" for 18 months, "catalog" afterwards.
    current_months: int = 18
    # Ten song sales count as one album.
    song_sales_per_album: int = 10
    # Albums must move at least this many US equivalents in the eligibility window.
    album_min_units: float = 10.0
    # The eligibility window runs from as_of - 9 to as_of - 2 days, inclusive.
    album_window_start_days: int = 9
    # Album history starts with chart year 2024; an empty album table loads from here.
    album_first_year: int = 2024
    album_backfill_start: dt.date = dt.date(2023, 12, 29)
    # Rolling mean of the last eight weekly rows per series.
    rolling_rows: int = 8
    # Seasonal forecast: level * (1 - w + w * ratio) for ratios inside [low, high].
    seasonal_weight: float = 0.3
    seasonal_ratio_low: float = 0.25
    seasonal_ratio_high: float = 4.0
    # The week number that has no counterpart last year and is always projected flat.
    leap_week: int = 53
    # National market and the genre taxonomy that the share tables use.
    national_market_id: int = -1
    genre_domain: str = "main"
    # Only US product and recording maps feed the album and artist tables.
    album_country: str = "US"
    # The unit whose volumes the second universe leaves out.
    under_review_name: str = "Under Review"
    universe_label: str = "Total Universe"
    universe_excl_label: str = "Total Universe (Excl Under Review)"


DEFAULTS = Settings()
