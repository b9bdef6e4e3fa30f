"""Scalar column expressions.

All of these are built-in Spark SQL expressions, so they run inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Characters stripped from both ends of region names and price texts: the
# Unicode White_Space set (U+0009 to U+000D, space, U+0085 next line, U+00A0
# no-break space, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F,
# U+3000 ideographic space) plus the information separators U+001C to U+001F.
WHITE_SPACE = "".join(
    chr(c)
    for c in (
        *range(0x09, 0x0E),
        *range(0x1C, 0x20),
        0x20,
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)

# A plain decimal number: optional sign, digits with an optional point (at
# least one digit), optional exponent. Anything else is not a price.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Exact type used to sum prices so that means do not depend on row order.
PRICE_DECIMAL = DecimalType(38, 18)

EARTH_RADIUS_KM = 6371.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space; inner text and case are kept, null stays null.

    A character-set trim, not a regular expression, so it is cheap per row.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def contains_class(c: Column | str, text: str) -> Column:
    """Case-sensitive, untrimmed substring test of a product label; null labels fail."""
    return F.coalesce(_col(c).contains(text), F.lit(False))


def week_start(c: Column | str) -> Column:
    """Monday on or before the calendar date (time of day ignored) of a DATE or TIMESTAMP_NTZ."""
    return F.trunc(F.to_date(_col(c)), "week")


def plain_decimal_double(text: Column) -> Column:
    """Already-trimmed price text to DOUBLE when it is a plain decimal (may be infinite)."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def finite(value: Column) -> Column:
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_price(c: Column | str) -> Column:
    """Price text to DOUBLE: the trimmed text must be a finite plain decimal, else null."""
    return finite(plain_decimal_double(strip_space(c)))


def plain_decimal_exact(text: Column) -> Column:
    """Already-trimmed price text as an exact DECIMAL(38, 18); null when unusable or out of range."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(PRICE_DECIMAL))


def price_decimal(c: Column | str) -> Column:
    """The same price as an exact DECIMAL(38, 18); null when unusable or out of that range."""
    return plain_decimal_exact(strip_space(c))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    half_dphi = (phi2 - phi1) / 2
    half_dlam = (F.radians(lon2) - F.radians(lon1)) / 2
    a = F.sin(half_dphi) * F.sin(half_dphi) + F.cos(phi1) * F.cos(phi2) * F.sin(half_dlam) * F.sin(half_dlam)
    a = F.least(a, F.lit(1.0))
    return 2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def forecast_id(county: Column | str, date: Column | str) -> Column:
    """Submission ID ``<county>_Week_<ISO week>``: unpadded week number, no year."""
    return F.concat(_col(county), F.lit("_Week_"), F.weekofyear(_col(date)).cast("string"))


def round_half_even(c: Column | str, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, ties to even, as ``rint(x * 10^d) / 10^d``."""
    scale = float(10**digits)
    return F.rint(_col(c) * scale) / scale


def clamp_to_band(pred: Column, last: Column, band: float) -> Column:
    """Clamp to [(1 - band)·last, (1 + band)·last]; a null input gives null, never a bound."""
    low, high = last * (1.0 - band), last * (1.0 + band)
    return F.when(pred.isNotNull() & last.isNotNull(), F.least(F.greatest(pred, low), high))
