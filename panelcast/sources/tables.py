"""Input tables of the forecasting jobs.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. The schema is
read from the file footers and the columns a job needs are checked before any
row is read, so a malformed delivery fails fast with a clear message.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# Columns each job reads, per table.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "market_prices": ("county", "obs_date", "wholesale", "commodity_class"),
    "price_revisions": ("delivery", "delivered_at", "county", "obs_date", "wholesale", "commodity_class"),
    "ministry_prices": ("county", "obs_date", "wholesale", "commodity_class", "reported_at"),
    "county_locations": ("key", "lat", "lon"),
    "target_counties": ("county", "list_order"),
    "forecast_dates": ("forecast_date",),
}


class MissingColumnsError(ValueError):
    """A table lacks columns that a job needs."""


def check_columns(df: DataFrame, name: str, required: tuple[str, ...]) -> DataFrame:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"table {name} lacks required columns {missing}; it has {df.columns}")
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` and check its required columns (schema only, no rows)."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return check_columns(df, name, REQUIRED_COLUMNS.get(name, ()))


class PanelInputs:
    """The six input tables of a forecasting run, each opened when it is first used."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "PanelInputs":
        return cls(spark, data_dir)

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def market(self) -> DataFrame:
        return self._read("market_prices")

    @cached_property
    def revisions(self) -> DataFrame:
        return self._read("price_revisions")

    @cached_property
    def ministry(self) -> DataFrame:
        return self._read("ministry_prices")

    @cached_property
    def locations(self) -> DataFrame:
        return self._read("county_locations")

    @cached_property
    def counties(self) -> DataFrame:
        return self._read("target_counties")

    @cached_property
    def dates(self) -> DataFrame:
        return self._read("forecast_dates")
