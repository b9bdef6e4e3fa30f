"""The submission sink: a headed CSV without index."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_submission(df: DataFrame, path: str) -> None:
    """Write the rows of ``df`` (already ordered) as headed CSV part files under ``path``.

    Part files follow the DataFrame's sort order, so reading them in name order
    gives the rows in order; no single task has to hold the whole result. The path must
    not exist yet: nothing is ever overwritten.
    """
    df.write.option("header", True).csv(path)
