"""Stream newly landed commerce batches into a raw table.

Each fetch run lands its rows as new Parquet files under one landing folder.
The stream reads the folder with an explicit schema, and every micro-batch is
cleaned and upserted exactly as a batch load does (see
:func:`cellarbook.operators.incremental.load_commerce_batch`). Progress lives
in the checkpoint. The load keeps the latest arrival of each id whatever the
order, so a micro-batch that is applied again, after a failure or with a new
checkpoint, changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cellarbook.operators.incremental import load_commerce_batch
from cellarbook.sources.buckets import BucketedTable

FEED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("data", T.StringType()),
    ]
)


def upsert_stream(
    spark: SparkSession,
    landing: str,
    table: BucketedTable,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Start a stream applying every landed file to ``table``; returns the query.

    Run it with ``trigger(availableNow=True)`` semantics: it processes what has
    landed and stops, so an hourly scheduler can start it after each fetch.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)

    def apply(batch: DataFrame, _: int) -> None:
        load_commerce_batch(table, batch, dt.datetime.now(dt.timezone.utc))

    return (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
