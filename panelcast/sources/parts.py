"""Stored tables whose versions share the parts that did not change.

A table is split by a function of its columns, such as the quarter of a week. Replacing some
parts writes only those, to a new folder, and then a list that says in which folder each part
lies. Readers follow the latest complete list, so a failed write changes nothing, and every
earlier version stays readable at the cost of its own parts alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame

from panelcast.sources.store import TableStore


class PartedTable:
    """One table of a store. ``part`` gives the part of a row as text; there must be few enough parts to list."""

    def __init__(self, store: TableStore, name: str, schema: str, part: Column):
        self.store, self.name, self.schema, self.part = store, name, schema, part

    def exists(self) -> bool:
        return self.store.exists(f"{self.name}_parts")

    def folders(self, version: int | None = None) -> dict[str, str]:
        """The folder that holds each part."""
        if not self.exists():
            return {}
        return {row.part: row.folder for row in self.store.read(f"{self.name}_parts", version).collect()}

    def read(self, parts: list[str] | None = None, version: int | None = None) -> DataFrame:
        """The whole table, or the named parts of it."""
        folders = self.folders(version)
        paths = [f"{folder}/part={part}" for part, folder in sorted(folders.items()) if parts is None or part in parts]
        spark = self.store.spark
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def parts_of(self, rows: DataFrame) -> list[str]:
        return [row.part for row in rows.select(self.part.alias("part")).distinct().collect()]

    def replace(self, rows: DataFrame, parts: list[str] | None = None) -> DataFrame:
        """Let the named parts hold exactly ``rows``, which lie in these parts only; without names, the whole table."""
        kept = {} if parts is None else {part: folder for part, folder in self.folders().items() if part not in parts}
        folder = f"{self.store.table_path(self.name)}/{uuid.uuid4().hex[:12]}"
        rows.withColumn("part", self.part).repartition("part").write.partitionBy("part").parquet(folder)
        written = self.store.spark.read.option("recursiveFileLookup", "true").schema(self.schema).parquet(folder).inputFiles()
        new = {path.rsplit("part=", 1)[1].split("/")[0]: folder for path in written}
        self.store.write(self.store.spark.createDataFrame(sorted((kept | new).items()), "part string, folder string"), f"{self.name}_parts")
        return self.read()
