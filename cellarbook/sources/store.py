"""Persistent tables kept as immutable versions on shared storage.

Plain Parquet cannot be updated in place, and a job must never overwrite the
files it is reading. A :class:`VersionedTable` therefore writes every new
state of a table to a fresh folder and then appends one line to the table's
manifest; readers take the newest version listed there. A job that dies
before the manifest line is written leaves an unreferenced folder and the
previous version stays current. Every attempt has a folder name of its own, so
any step can be rerun after a failure.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MANIFEST = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("path", T.StringType()),
    ]
)


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_MANIFEST).json(self.manifest_path)
        except AnalysisException:
            return None

    def _latest(self) -> tuple[int, str | None]:
        m = self._manifest()
        if m is None:
            return 0, None
        rows = m.agg(
            F.max_by("path", "seq").alias("path"),
            F.max("seq").alias("seq"),
        ).first()
        if rows is None or rows["seq"] is None:
            return 0, None
        return int(rows["seq"]), rows["path"]

    def exists(self) -> bool:
        return self._latest()[1] is not None

    def read(self) -> DataFrame | None:
        """The current version, or None before the first commit."""
        path = self._latest()[1]
        return None if path is None else self.spark.read.parquet(path)

    def commit(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next version and make it current."""
        return self.publish(self.write(df, partition_by))

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` beside the current version, which stays current; returns the new folder."""
        path = f"{self.root}/v{self._latest()[0] + 1:06d}-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def publish(self, path: str) -> str:
        """Make a written version current."""
        seq = self._latest()[0] + 1
        entry = self.spark.createDataFrame([(seq, path)], _MANIFEST)
        entry.coalesce(1).write.mode("append").json(self.manifest_path)
        return path
