"""Stored tables.

A job that must persist a table writes it as Parquet under a root folder. Each
write goes to a new numbered version folder and is read back from there, so a
failed write never damages the previous version, readers always see a complete
table, and the returned DataFrame no longer carries the lineage of the job that
built it (recomputation after a lost executor starts from the stored files).

The root defaults to a run folder inside the cluster's shared checkpoint
directory (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Shared folder for stored tables and streaming checkpoints.

    Uses the session's checkpoint directory. Only a local-mode session without
    one gets a private temporary folder; on a cluster the setting is required,
    since a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="panelcast-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    @classmethod
    def for_run(cls, spark: SparkSession, name: str = "run") -> "TableStore":
        """A fresh store in the shared work folder, one per job run."""
        return cls(spark, f"{work_root(spark)}/panelcast/{name}-{uuid.uuid4().hex[:12]}")

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[int]:
        """Complete versions of a table, ascending."""
        return self._versions(name)

    def _versions(self, name: str) -> list[int]:
        path = self._Path(self.table_path(name))
        if not self._fs.exists(path):
            return []
        found = []
        for status in self._fs.listStatus(path):
            leaf = status.getPath().getName()
            if leaf.startswith("v") and leaf[1:].isdigit():
                if self._fs.exists(self._Path(status.getPath(), "_SUCCESS")):
                    found.append(int(leaf[1:]))
        return sorted(found)

    def latest_version(self, name: str) -> int | None:
        versions = self._versions(name)
        return versions[-1] if versions else None

    def exists(self, name: str) -> bool:
        return self.latest_version(name) is not None

    def read(self, name: str, version: int | None = None) -> DataFrame:
        version = self.latest_version(name) if version is None else version
        if version is None:
            raise FileNotFoundError(f"no stored table {name} under {self.root}")
        return self.spark.read.parquet(f"{self.table_path(name)}/v{version:06d}")

    def write(self, df: DataFrame, name: str, version: int | None = None, partition_by: list[str] | None = None) -> DataFrame:
        """Write a new version (or rewrite a given one, which makes replays idempotent) and read it back."""
        if version is None:
            latest = self.latest_version(name)
            version = 0 if latest is None else latest + 1
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.table_path(name)}/v{version:06d}")
        return self.read(name, version)
