"""Constants of the forecasting method, gathered in one frozen object.

Jobs take a ``ForecastConfig`` so that a caller can change a threshold without
touching the operators; the defaults are the values the method is tuned with.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class ForecastConfig:
    # Product label a row must contain (case-sensitive, anywhere in the text).
    class_text: str = "White_Maize"

    # Auxiliary weekly grid: every Monday in this closed date range.
    grid_start: dt.date = dt.date(2021, 1, 1)
    grid_end: dt.date = dt.date(2026, 1, 31)
    # A region is sparse when strictly more than this share of grid weeks is missing.
    max_missing_share: float = 0.3
    # The neighbour price ratio needs at least this many shared weeks, else it is 1.0.
    min_shared_weeks: int = 11
    # Trailing window of the smoothed auxiliary price, current week included.
    smooth_weeks: int = 3

    # Temporal split of the feature table and recency weighting.
    train_end: dt.date = dt.date(2024, 9, 30)
    valid_end: dt.date = dt.date(2025, 12, 31)
    recent_from_year: int = 2024
    recent_weight: float = 2.0

    # Momentum and naive forecast.
    momentum_rows: int = 3
    recent_mean_rows: int = 6
    lag_mean_rows: int = 3
    momentum_damping: float = 0.3
    # Blend of model and naive forecast, bias share and clipping band.
    model_share: float = 0.6
    bias_share: float = 0.7
    band: float = 0.10
    # Forecast for regions with fewer than ``min_history`` merged rows.
    min_history: int = 2
    fallback_price: float = 40.0
    digits: int = 2

    # Boosted trees.
    trees: int = 80
    learning_rate: float = 0.03
    max_depth: int = 3
    min_rows_per_leaf: int = 15
    l2: float = 3.0
    max_bins: int = 255


DEFAULT_CONFIG = ForecastConfig()
