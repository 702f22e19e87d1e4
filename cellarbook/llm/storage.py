"""Written intermediates in the shared storage folder."""

from __future__ import annotations

import os

from pyarrow import fs
from pyspark.sql import Column, DataFrame, functions as F

from cellarbook.session import new_table_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Later passes scan the written copy, which cuts the lineage and survives the
    loss of the executors that computed it.
    """
    path = new_table_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_row(df: DataFrame) -> Column:
    """All columns in one struct called ``row``, so that columns added beside it clash with none."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system of a shared folder and the folder's place in it, for tasks that write their own files."""
    uri = path if "://" in path or path.startswith("file:") else f"file://{os.path.abspath(path)}"
    return fs.FileSystem.from_uri(uri)
