"""Joins of tables that have rows for every region and week."""

from __future__ import annotations

from pyspark.sql import DataFrame


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` as one side of a join that deals both sides out by key.

    Stored panels repeat their regions, weeks and prices, so their files are many times smaller than
    their rows. The planner goes by file sizes and would send such tables whole to the driver and to every executor.
    """
    return df.hint("merge")
