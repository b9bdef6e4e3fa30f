"""Intermediate tables of one operator run, kept in the folder that all executors share.

Writing a table and reading it back cuts the lineage: when an executor is lost, later
stages start again from the stored files. Tables that no result needs any more can be
dropped; only tables written through the same workspace are ever removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources.store import work_root


class Workspace:
    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{work_root(spark)}/llm/{name}-{uuid.uuid4().hex[:12]}"
        self._paths: dict[str, str] = {}

    def put(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table under a name not used before in this workspace, and read it back."""
        if name in self._paths:
            raise ValueError(f"table {name} is already stored")
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self._paths[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables stored by this workspace that no later result reads."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self._paths.pop(name))
            path.getFileSystem(conf).delete(path, True)
