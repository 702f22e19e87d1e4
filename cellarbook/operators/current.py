"""Current documents: the latest usable version of each record in a feed.

Commerce feeds carry every fetched version of a record. The current version
of an id is its usable row (valid id, data a JSON object) with the latest
``fetched_at``, then the greatest ``position``, then the greatest
``updatedAt`` with NULL counting as greatest.

Reservation-system exports repeat records across files; the current version
is the last occurrence when files are ordered by the number in their name
(compared as an integer, so 10 follows 9) and records by position.

Both are computed with a keyed ``max_by`` aggregate rather than a window: the
aggregate is partially evaluated before the shuffle, so repeated rows and
frequently re-fetched ids are collapsed map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.functions.documents import is_json_object, parse
from cellarbook.functions.text import valid_id
from cellarbook.functions.time import utc_instant


def export_file_number(file_name: Column) -> Column:
    """The integer N of ``prefix-N.json``; NULL when the name does not match."""
    return F.regexp_extract(file_name, r"-(\d+)\.json$", 1).try_cast("bigint")


def current_commerce(feed: DataFrame, schema: str, every_load: bool = False) -> DataFrame:
    """Latest usable version per id of a commerce feed, or per id and load with ``every_load``.

    Returns ``(id, load_ts, position, doc)`` where ``doc`` is the parsed
    document and ``load_ts`` the ``fetched_at`` of the chosen row.
    """
    usable = feed.filter(valid_id(F.col("id")) & is_json_object(F.col("data")))
    parsed = usable.select(
        "id", "fetched_at", "position", parse(F.col("data"), schema).alias("doc")
    )
    updated = utc_instant(F.col("doc.updatedAt"))
    rank = F.struct(F.col("fetched_at"), F.col("position"), updated.isNull(), updated)
    load = [F.col("fetched_at").alias("load")] if every_load else []
    latest = parsed.groupBy("id", *load).agg(
        F.max_by(F.struct("fetched_at", "position", "doc"), rank).alias("r")
    )
    return latest.select(
        "id",
        F.col("r.fetched_at").alias("load_ts"),
        F.col("r.position").alias("position"),
        F.col("r.doc").alias("doc"),
    )


def with_next_load(versions: DataFrame) -> DataFrame:
    """Add ``next_load_ts``, when the next version of the id came; ``versions`` has one per id and load."""
    return versions.withColumn("next_load_ts", F.lead("load_ts").over(Window.partitionBy("id").orderBy("load_ts")))


def current_before(versions: DataFrame, moment: Column) -> DataFrame:
    """Current documents as they were before ``moment``, out of :func:`with_next_load`.

    Every version says how long it stood, so that no document is moved, however many
    moments are asked for.
    """
    stood = (F.col("load_ts") < moment) & (F.col("next_load_ts").isNull() | (F.col("next_load_ts") >= moment))
    return versions.filter(stood).drop("next_load_ts")


def commerce_version() -> Column:
    """Rank of a current document among the versions of its id."""
    updated = utc_instant(F.col("doc.updatedAt"))
    return F.struct(F.col("load_ts"), F.col("position"), updated.isNull(), updated)


def export_version() -> Column:
    """Rank of a current export record among the occurrences of its id."""
    return F.struct(export_file_number(F.col("file_name")), F.col("file_pos"))


def current_export(feed: DataFrame, schema: str) -> DataFrame:
    """Last occurrence per id of the parseable records of an export feed.

    Returns ``(id, file_name, file_pos, doc)``.
    """
    parsed = feed.filter(is_json_object(F.col("data"))).select(
        "id", "file_name", "file_pos", parse(F.col("data"), schema).alias("doc")
    )
    rank = F.struct(export_file_number(F.col("file_name")), F.col("file_pos"))
    latest = parsed.groupBy("id").agg(
        F.max_by(F.struct("file_name", "file_pos", "doc"), rank).alias("r")
    )
    return latest.select(
        "id",
        F.col("r.file_name").alias("file_name"),
        F.col("r.file_pos").alias("file_pos"),
        F.col("r.doc").alias("doc"),
    )
