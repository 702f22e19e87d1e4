"""Landed source files: commerce API pages and reservation-system exports.

Fetching is done elsewhere; these readers take the files as they were landed
on shared storage. Each file is read whole (one row per file), parsed as a
JSON array of documents and exploded, so every document stays raw JSON text
for the raw tables and is typed later by the staging jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.functions.text import valid_id
from cellarbook.operators.incremental import export_file_number

# Array key of each commerce entity in an API response page.
API_ENTITIES = ("customers", "orders", "products", "clubMemberships")

# Export file prefixes of the reservation system.
EXPORT_PREFIXES = ("guest-profile", "reservation")


def _whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file. A folder named ``file_name=<name>`` gives the landed file's name."""
    files = spark.read.text(path, wholetext=True)
    name = F.col("_metadata.file_name")
    if "file_name" in files.columns:
        name = F.coalesce(F.col("file_name").cast("string"), name)
    return files.select(
        F.col("_metadata.file_path").alias("file_path"),
        name.alias("file_name"),
        F.col("value"),
    )


def read_api_pages(spark: SparkSession, path: str, entity: str, since: dt.datetime) -> DataFrame:
    """Documents of landed API pages updated on or after the UTC date of ``since``.

    One row per document and page: id, updated_at, page_file, page_index (its
    place in the page's array) and the document as JSON text.
    """
    if entity not in API_ENTITIES:
        raise ValueError(f"unknown entity {entity!r}; expected one of {API_ENTITIES}")
    pages = _whole_files(spark, path)
    docs = F.from_json(F.col("value"), f"struct<`{entity}`: array<string>>")[entity]
    rows = pages.select("file_path", F.posexplode(docs).alias("page_index", "data"))
    updated = F.try_to_timestamp(F.get_json_object("data", "$.updatedAt"))
    return rows.select(
        F.get_json_object("data", "$.id").alias("id"),
        updated.alias("updated_at"),
        F.col("file_path").alias("page_file"),
        F.col("page_index").cast("int"),
        "data",
    ).filter(F.to_date("updated_at") >= F.lit(since.date()))


def _export_records(spark: SparkSession, path: str) -> DataFrame:
    files = _whole_files(spark, path)
    text = F.trim(F.col("value"))
    as_array = F.when(text.startswith("{"), F.concat(F.lit("["), text, F.lit("]"))).otherwise(text)
    return files.select(
        "file_name",
        text.alias("text"),
        F.from_json(as_array, "array<string>").alias("records"),
    )


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Records of export files (an array of records or one object), in arrival order.

    Files are ordered by the number in their name, records by their place in
    the file.
    """
    recs = _export_records(spark, path)
    rows = recs.select("file_name", F.posexplode("records").alias("record_index", "data"))
    return rows.select(
        "file_name",
        F.col("record_index").cast("int"),
        F.get_json_object("data", "$.id").alias("id"),
        "data",
    ).orderBy(export_file_number(F.col("file_name")).asc_nulls_last(), "file_name", "record_index")


def rejected_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Export files that hold no records, with the reason."""
    recs = _export_records(spark, path)
    reason = F.when(F.col("records").isNull() & F.col("text").rlike(r"^\s*[\[{]"), F.lit("unparseable")).when(
        F.col("records").isNull(), F.lit("not an array or object")
    )
    return recs.select("file_name", reason.alias("reason")).filter(F.col("reason").isNotNull())


def export_file_log(spark: SparkSession, path: str) -> DataFrame:
    """What became of each export file: ``file_name``, ``status``, ``reason``, ``records`` and its ``text``.

    A file loads if its whole text is one JSON array or object. The reason is
    ``not_json`` for text that is no JSON, and ``not_records`` for any other value.
    """
    files = _whole_files(spark, path).withColumn("text", F.btrim("value", F.lit(" \t\r\n")))
    # In brackets, a text is one JSON value if it makes an array of one element.
    is_json = F.coalesce(F.json_array_length(F.concat(F.lit("["), "text", F.lit("]"))) == 1, F.lit(False))
    is_array, is_object = F.col("text").startswith("["), F.col("text").startswith("{")
    reason = F.when(~is_json, "not_json").when(~is_array & ~is_object, "not_records")
    records = F.when(reason.isNotNull(), 0).when(is_object, 1).otherwise(F.json_array_length("text"))
    return files.select(
        "file_name",
        F.when(reason.isNull(), "loaded").otherwise("rejected").alias("status"),
        reason.alias("reason"),
        records.cast("bigint").alias("records"),
        "text",
    )


def load_export_folder(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Write the records of good export files and the texts of rejected ones below ``root``.

    Records go to ``records``, rejected files to ``rejected``. Returns a row per file
    without its text.
    """
    log = export_file_log(spark, path)
    text = F.when(F.col("text").startswith("{"), F.concat(F.lit("["), "text", F.lit("]"))).otherwise(F.col("text"))
    records = F.posexplode(F.from_json(text, "array<string>")).alias("record_index", "data")
    log.filter("status = 'loaded'").select("file_name", records).write.parquet(f"{root}/records")
    log.filter("status = 'rejected'").write.parquet(f"{root}/rejected")
    return log.drop("text")


def latest_export(feed: DataFrame, prefix: str) -> DataFrame:
    """Records of the newest export file of ``prefix``, last occurrence per valid id.

    The newest file has the largest integer N in ``prefix-N.json``; when no
    name matches, the first file in name order is taken. The file list is one
    row per file, so choosing the file is a tiny aggregate, and only that
    file's records are then read.
    """
    n = F.regexp_extract(F.col("file_name"), rf"^{prefix}-(\d+)\.json$", 1).try_cast("bigint")
    files = feed.select("file_name").distinct().select("file_name", n.alias("n"))
    pick = files.agg(
        F.coalesce(F.max_by("file_name", "n"), F.min("file_name")).alias("file_name")
    )
    chosen = feed.join(F.broadcast(pick), "file_name").filter(valid_id(F.col("id")))
    last = chosen.groupBy("file_name", "id").agg(F.max_by("data", "file_pos").alias("data"))
    return last.select(F.lit(prefix).alias("prefix"), "file_name", "id", "data")
