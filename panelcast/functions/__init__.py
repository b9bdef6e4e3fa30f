"""Column expressions: key and price cleaning, week floor, distance, IDs, rounding."""

from panelcast.functions.columns import (
    EARTH_RADIUS_KM,
    clamp_to_band,
    contains_class,
    finite,
    plain_decimal_double,
    plain_decimal_exact,
    forecast_id,
    haversine_km,
    parse_price,
    price_decimal,
    round_half_even,
    strip_space,
    week_start,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "clamp_to_band",
    "contains_class",
    "finite",
    "plain_decimal_double",
    "plain_decimal_exact",
    "forecast_id",
    "haversine_km",
    "parse_price",
    "price_decimal",
    "round_half_even",
    "strip_space",
    "week_start",
]
