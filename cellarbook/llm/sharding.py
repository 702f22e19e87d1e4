"""Shuffled training shards by a two-pass external shuffle.

The first pass scatters the rows into buckets that fit in memory, by seeded
hashes. The second pass shuffles each bucket (Spark's ``shuffle`` is a
Fisher-Yates shuffle) and writes it. A row's shard depends on its ``doc_id`` and
the number of shards alone: each shard draws a hash for the id and the highest
draw wins, so that one more shard takes rows only into itself.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from cellarbook.session import new_table_path

BUCKET_BYTES = 8 << 20


def shard_of(key: Column, n_shards: int, seed: int = 0) -> Column:
    """Shard of a key: the one with the highest seeded draw."""
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(i), key).alias("draw"), F.lit(i).alias("shard")) for i in range(n_shards)]
    return F.array_max(F.array(*draws))["shard"]


def text_size(text: str = "text") -> Column:
    """UTF-8 bytes of a text and one for its end; null counts as empty."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def write_shards(docs: DataFrame, path: str, n_shards: int = 8, seed: int = 0) -> DataFrame:
    """Write ``docs`` to ``path`` in ``n_shards`` shuffled shards and read them back.

    Needs the columns ``doc_id`` and ``text``; every other column of a type that
    Spark can order is carried along inside the column ``document``. Each row also
    has its ``shard`` and its ``slot`` there, counted from 0 without gaps. Null
    ids and texts are values like any other, repeated rows all stay, and an
    empty table gives empty shards. Equal seeds give equal
    shards; the slots in them also depend on the session's number of shuffle partitions.
    """
    rows = docs.select(
        F.struct("doc_id", *[c for c in docs.columns if c != "doc_id"]).alias("document"),
        shard_of(F.col("doc_id"), n_shards, seed).alias("shard"),
        F.xxhash64(F.lit(seed + 1), "doc_id", "text").alias("draw"),
    )
    total = docs.agg(F.sum(text_size())).first()[0] or 0
    buckets = max(1, math.ceil(total / n_shards / BUCKET_BYTES))
    rows = rows.withColumn("bucket", F.pmod("draw", F.lit(buckets))).drop("draw")

    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    first = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))

    # Sorted input makes a repeated task shuffle alike.
    gathered = rows.groupBy("shard", "bucket").agg(F.array_sort(F.collect_list("document")).alias("documents"))
    shuffled = (
        gathered.join(first, ["shard", "bucket"])
        .sortWithinPartitions("shard", "bucket")
        .select("shard", "first", F.posexplode(F.shuffle("documents", seed)).alias("place", "document"))
        .select("document", (F.col("first") + F.col("place")).alias("slot"), "shard")
    )
    shuffled.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(shuffled.schema).parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every row of ``documents`` in eight shuffled shards, read from the written files."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    written = write_shards(docs, new_table_path(spark, "shards"))
    return written.select(
        "document.doc_id",
        text_size("document.text").alias("size"),
        F.crc32(F.coalesce("document.text", F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        F.col("shard").cast("int"),
        F.col("slot").cast("long"),
        shard_of(F.col("document.doc_id"), 9).alias("grown_shard"),
    )
