"""Session helpers: UTC session time and the shared storage folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Instants in the feeds are UTC; with a UTC session a ``timestamp`` column
    casts to the UTC wall clock, which the local-time helpers rely on.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Persistent tables (raw tables, staged tables, snapshots, stream state) live
    under it, so they survive the loss of any executor.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a shared folder: persistent tables are written there."
            )
        # A single-machine session has no cluster storage; use a scratch folder.
        root = tempfile.mkdtemp(prefix="cellarbook-")
        spark.conf.set(CHECKPOINT_KEY, root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used location for a table written by this run."""
    return f"{storage_root(spark)}/cellarbook/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Used where one intermediate feeds several passes (a count, a sample and
    the final numbering, or many report branches): each pass then scans the
    columns it needs of the written copy instead of recomputing the whole
    lineage, and the copy survives the loss of the executors that computed it.
    It is compressed Parquet, a fraction of the size of the rows in memory.
    """
    path = new_table_path(df.sparkSession, "intermediate")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_together(jobs: Iterable[Callable[[], T]], at_once: int = 8) -> list[T]:
    """Results of independent steps, several of which run on the cluster at a time."""
    with ThreadPoolExecutor(at_once) as pool:
        return [job.result() for job in [pool.submit(job) for job in jobs]]
