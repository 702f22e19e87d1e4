"""Persistent tables that a load changes in part.

A :class:`BucketedTable` deals its rows to buckets by a hash of their key. A change
rewrites the buckets that hold changed keys and leaves the folders of all others as
they are; the manifest line of each change names one folder per bucket. The keys of
every change are kept too, so a table that is built from this one can be brought up
to date from the changed keys alone (:func:`follow`). How far it has come is part of
its own manifest line and thus becomes current together with its rows.

Choose ``buckets`` when the table is made, so that one holds about a gigabyte.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

MANIFEST = (
    "seq long, buckets int, folders array<struct<bucket: int, path: string>>, changed string, "
    "positions array<struct<source: string, seq: long>>"
)


class State(NamedTuple):
    """What one manifest line says; ``folders`` by bucket, ``positions`` by source table."""

    seq: int
    buckets: int
    folders: dict[int, str]
    positions: dict[str, int]


class BucketedTable:
    def __init__(self, spark: SparkSession, root: str, key: str = "id", buckets: int = 16):
        self.spark, self.root, self.key, self.buckets = spark, root.rstrip("/"), key, buckets

    def _lines(self) -> list[Row]:
        """The manifest, a line per change."""
        try:
            return self.spark.read.schema(MANIFEST).json(f"{self.root}/_manifest").collect()
        except AnalysisException:
            return []

    def state(self) -> State:
        last = max(self._lines(), key=lambda line: line.seq, default=None)
        if last is None:
            return State(0, self.buckets, {}, {})
        return State(last.seq, last.buckets, {f.bucket: f.path for f in last.folders}, {p.source: p.seq for p in last.positions})

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")

    def read(self, buckets: list[int] | None = None) -> DataFrame | None:
        """The current rows, or those of some buckets; None if nothing is stored there."""
        folders = self.state().folders
        paths = [path for bucket, path in folders.items() if buckets is None or bucket in buckets]
        return self.spark.read.parquet(*paths) if paths else None

    def read_keys(self, keys: DataFrame) -> DataFrame | None:
        """The current rows of the given keys, read from their buckets only."""
        touched = keys.select(self._bucket(self.state().buckets).alias("b")).distinct().collect()
        rows = self.read([r.b for r in touched])
        return None if rows is None else rows.join(keys.select(self.key), self.key, "left_semi")

    def replace(self, keys: DataFrame, rows: DataFrame, positions: dict[str, int] | None = None) -> int:
        """Put ``rows`` in the place of all rows with one of ``keys``; returns how many buckets were rewritten.

        A key without new rows is deleted. Null is a key like any other. ``rows`` may be
        read from this table. Without any key, only ``positions`` are recorded.
        """
        state = self.state()
        changed, folder = self._new_folders(state)
        bucket = self._bucket(state.buckets).alias("bucket")
        keys.select(self.key, bucket).distinct().write.parquet(changed)
        keys = self.spark.read.parquet(changed)
        touched = [r.bucket for r in keys.select("bucket").distinct().collect()]
        if not touched and not positions:
            return 0
        folders = {b: path for b, path in state.folders.items() if b not in touched}
        if touched:
            kept = self._kept(touched, keys)
            if kept is not None:
                rows = kept.unionByName(rows.select(*kept.columns))
            rows.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(folder)
            folders |= {b: f"{folder}/bucket={b}" for b in self._written(folder)}
        self._record(state, folders, changed, positions or {})
        return len(touched)

    def upsert(self, rows: DataFrame) -> int:
        """Put ``rows`` in the place of all rows with one of their keys; returns how many buckets were rewritten.

        ``rows`` are computed once and written where they stay, so large rows move no
        further than their own computation moves them.
        """
        state = self.state()
        changed, folder = self._new_folders(state)
        bucket = self._bucket(state.buckets)

        def add(part: DataFrame) -> None:
            part = part.withColumn("bucket", bucket)
            part.write.mode("append").option("compression", "zstd").partitionBy("bucket").parquet(folder)

        add(rows)
        touched = self._written(folder)
        if not touched:
            return 0
        self.spark.read.parquet(folder).select(self.key, "bucket").write.parquet(changed)
        kept = self._kept(list(touched), self.spark.read.parquet(changed))
        if kept is not None:
            add(kept)
        self._record(state, state.folders | {b: f"{folder}/bucket={b}" for b in touched}, changed, {})
        return len(touched)

    def _new_folders(self, state: State) -> tuple[str, str]:
        """Folders for the changed keys and the rows of the next change."""
        name = f"{state.seq + 1:06d}-{uuid.uuid4().hex}"
        return f"{self.root}/changed/{name}", f"{self.root}/rows/{name}"

    def _kept(self, buckets: list[int], keys: DataFrame) -> DataFrame | None:
        """Stored rows of some buckets without those of ``keys``."""
        stored = self.read(buckets)
        gone = keys.select(F.col(self.key).alias("gone"))
        return None if stored is None else stored.join(gone, F.col(self.key).eqNullSafe(F.col("gone")), "left_anti")

    def _record(self, state: State, folders: dict[int, str], changed: str, positions: dict[str, int]) -> None:
        """Make a written change current."""
        line = [(state.seq + 1, state.buckets, list(folders.items()), changed, list((state.positions | positions).items()))]
        self.spark.createDataFrame(line, MANIFEST).coalesce(1).write.mode("append").json(f"{self.root}/_manifest")

    def _written(self, folder: str) -> set[int]:
        try:
            files = self.spark.read.parquet(folder).inputFiles()
        except AnalysisException:  # no row is left in any touched bucket
            return set()
        return {int(re.search(r"/bucket=(\d+)/", file)[1]) for file in files}

    def changed_keys(self, after: int) -> DataFrame | None:
        """Keys changed after position ``after``; None if there are none."""
        paths = [line.changed for line in self._lines() if line.seq > after]
        return self.spark.read.parquet(*paths).select(self.key).distinct() if paths else None


def follow(source: BucketedTable, target: BucketedTable, build: Callable[[DataFrame], DataFrame]) -> int:
    """Rebuild the rows of ``target`` whose source rows changed since it last looked.

    ``build`` turns rows of ``source`` into rows of ``target``, whose key holds the
    source's keys. All target rows of a changed key are replaced, so children that a
    record lost disappear. Returns how many buckets of ``target`` were rewritten.
    """
    now = source.state().seq
    keys = source.changed_keys(target.state().positions.get(source.root, 0))
    if keys is None:
        return 0
    rows = source.read_keys(keys)
    if rows is None:  # all buckets of the changed keys are empty now
        rows = source.read().limit(0)
    return target.replace(keys.withColumnRenamed(source.key, target.key), build(rows), {source.root: now})
