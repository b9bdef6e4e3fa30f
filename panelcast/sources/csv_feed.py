"""Headed CSV price feeds.

Columns are bound by header name, never by position. Senders order their columns as they
like, even within one feed, and an explicit CSV schema would bind by position. So the header of
every file is looked up first, and files with the same header are read together, every field as
text. A file that lacks a required column fails before any row is read. Exact missing markers
in any field become null.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from functools import cached_property, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.tables import MissingColumnsError, PanelInputs

# Field texts read as missing, as in the usual CSV conventions of the feeds.
MISSING_MARKERS = ("", "NA", "N/A", "NULL", "null", "None", "NaN")

# Header names of both feeds and the column names they map to.
TARGET_HEADER = {
    "County": "county",
    "Date": "obs_date",
    "WholeSale": "wholesale",
    "Commodity_Classification": "commodity_class",
}
AUX_HEADER = {
    "County": "county",
    "Date": "obs_date",
    "Wholesale": "wholesale",
    "Commodity_Classification": "commodity_class",
}


def _missing_as_null(c: str):
    return F.when(~F.col(c).isin(*MISSING_MARKERS), F.col(c))


def files_by_header(spark: SparkSession, path: str | list[str]) -> dict[tuple[str, ...], list[str]]:
    """The files under a path, grouped by their header. Of each file only the first record is read; empty files are left out."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found: dict[tuple[str, ...], list[str]] = {}
    for uri in sorted(spark.read.text(path).inputFiles()):
        file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(file.getFileSystem(conf).open(file), "UTF-8"))

        def lines(reader=reader) -> Iterator[str]:
            while (line := reader.readLine()) is not None:
                yield line + "\n"

        try:
            header = next(csv.reader(lines()), None)
        finally:
            reader.close()
        if header:
            found.setdefault((header[0].removeprefix("\ufeff"), *header[1:]), []).append(file.toString())
    return found


def read_csv_feed(spark: SparkSession, path: str | list[str], header: dict[str, str] = TARGET_HEADER) -> DataFrame:
    """Read headed CSV files into (county, obs_date DATE, wholesale, commodity_class), each by its own header."""
    groups = files_by_header(spark, path)
    for columns, files in groups.items():
        if missing := [name for name in header if name not in columns]:
            raise MissingColumnsError(f"CSV file {files[0]} lacks header columns {missing}; it has {list(columns)}")
    columns = [_missing_as_null(source).alias(target) for source, target in header.items()]
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("enforceSchema", False)
    parts = [reader.csv(files).select(*columns) for files in groups.values()]
    empty = spark.createDataFrame([], ", ".join(f"{target} string" for target in header.values()))
    return reduce(DataFrame.unionByName, parts or [empty]).withColumn("obs_date", F.try_to_date("obs_date"))


def read_csv_deliveries(spark: SparkSession, deliveries: list[tuple[int, str]]) -> DataFrame:
    """The rows of all listed deliveries with their numbers as ``delivery``; absent paths are skipped."""
    found = spark.createDataFrame([], "delivery int, county string, obs_date date, wholesale string, commodity_class string")
    for number, path in deliveries:
        try:
            feed = read_csv_feed(spark, path)
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                continue
            raise
        found = found.unionByName(feed.withColumn("delivery", F.lit(number)))
    return found


class CsvInputs(PanelInputs):
    """Price feeds from headed CSV files; regions, coordinates and dates from the tables of ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, target: str | list[str], deliveries: list[tuple[int, str]], aux: str | list[str] | None = None):
        super().__init__(spark, data_dir)
        self._target, self._deliveries, self._aux = target, deliveries, aux

    @cached_property
    def market(self) -> DataFrame:
        return read_csv_feed(self.spark, self._target)

    @cached_property
    def revisions(self) -> DataFrame:
        return read_csv_deliveries(self.spark, self._deliveries)

    @cached_property
    def ministry(self) -> DataFrame:
        if self._aux is None:
            return super().ministry
        return read_csv_feed(self.spark, self._aux, AUX_HEADER)
