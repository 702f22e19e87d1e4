"""Incremental loading: clean, upsert, watermarks and late-update refreshes.

The raw tables hold one current document per id: the arrival with the greatest
``(fetched_at, position)`` among all rows ever loaded. A load compares the landed
rows with the stored ones by that rule, so runs may arrive late, in any order,
split in any way or more than once, and the table ends up the same.

Upserts skip rows identical to the stored ones, so replaying a batch (or all
batches) leaves a table unchanged, down to its load times.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.config import DEFAULT_SETTINGS, Settings
from cellarbook.functions.text import valid_id
from cellarbook.functions.time import utc_instant
from cellarbook.session import materialize
from cellarbook.sources.buckets import BucketedTable

RAW_COLUMNS = ["id", "last_processed_at", "data", "row_hash", "loaded_at", "position"]
EXPORT_RAW_COLUMNS = ["id", "data", "source_file", "last_processed_at"]


@dataclass
class LoadReport:
    """What one load did."""

    watermark: dt.datetime | None
    dropped_ids: int


def clean_batch(batch: DataFrame) -> DataFrame:
    """Valid ids only; per id the last arrival by ``(fetched_at, position)``.

    ``max_by`` is partially aggregated before the shuffle, so a hot id or a
    replayed batch collapses map-side.
    """
    return (
        batch.filter(valid_id(F.col("id")))
        .groupBy("id")
        .agg(F.max_by(F.struct("fetched_at", "position", "data"), F.struct("fetched_at", "position")).alias("r"))
        .select("id", "r.*")
    )


def row_hash(*cols: str):
    """A stable hash of the given columns, as hex text."""
    return F.lower(F.hex(F.xxhash64(*cols)))


def raw_envelope(clean: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Raw-table rows: id, load lineage and a content hash around the document text."""
    return clean.select(
        "id",
        F.col("fetched_at").alias("last_processed_at"),
        "data",
        row_hash("id", "data").alias("row_hash"),
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
        "position",
    )


def later_arrivals(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Rows of ``batch`` that arrived after the stored row of their id, or have none."""
    if target is None:
        return batch
    stored = target.select("id", F.struct("last_processed_at", "position").alias("stored"))
    return (
        batch.join(stored, "id", "left")
        .filter(F.col("stored").isNull() | (F.struct("last_processed_at", "position") > F.col("stored")))
        .drop("stored")
    )


def upsert(target: DataFrame | None, batch: DataFrame, keys: list[str], compare: list[str] | None = None) -> DataFrame:
    """Insert new keys and replace matched rows whole; nothing is deleted.

    With ``compare``, a batch row equal to the stored row on those columns is
    not applied, so the stored row (and its load time) stays as it was.
    """
    if target is None:
        return batch
    incoming = batch
    if compare:
        same = target.select(*keys, *compare)
        incoming = batch.join(same, keys + compare, "left_anti")
    gone = incoming.select(*[F.col(k).alias(f"_{k}") for k in keys])
    same_key = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]  # null is a key like any other
    return target.join(gone, same_key, "left_anti").unionByName(incoming.select(*target.columns))


# Ways to treat a load whose columns differ from the stored table's.
COLUMN_CHANGES = ("sync_all_columns", "append_new_columns", "ignore")


def upsert_changed(target: DataFrame, batch: DataFrame, keys: list[str], on_change: str) -> DataFrame:
    """Merge a batch with other columns than the stored table; nothing is deleted.

    ``sync_all_columns`` gives the table the batch's columns,
    ``append_new_columns`` adds new ones and ``ignore`` keeps the stored ones.
    A merged row takes the batch's values and keeps stored values of columns
    that the batch lacks.
    """
    added = [c for c in batch.columns if c not in target.columns]
    columns = {
        "sync_all_columns": batch.columns,
        "append_new_columns": target.columns + added,
        "ignore": target.columns,
    }[on_change]
    stored = target.select(*keys, F.struct(*target.columns).alias("_stored"))
    loaded = batch.select(*keys, F.struct(*batch.columns).alias("_loaded"))

    def value(c: str) -> Column:
        old = F.col("_stored")[c] if c in target.columns else F.lit(None)
        new = F.col("_loaded")[c] if c in batch.columns else old
        return F.when(F.col("_loaded").isNotNull(), new).otherwise(old).alias(c)

    return stored.join(loaded, keys, "full_outer").select(*[value(c) for c in columns])


def high_watermark(table: DataFrame | None, column: str = "last_processed_at") -> int | None:
    """Greatest load time in a table as epoch microseconds; None before the first load.

    Instants travel as integers so that the driver's own time zone never
    shifts them.
    """
    if table is None:
        return None
    return table.agg(F.unix_micros(F.max(column))).first()[0]


def instant(micros: int):
    """Epoch microseconds as a ``timestamp`` literal column."""
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def as_utc(micros: int | None) -> dt.datetime | None:
    if micros is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def load_commerce_batch(table: BucketedTable, feed: DataFrame, loaded_at: dt.datetime) -> LoadReport:
    """Clean the landed rows and upsert those that are later than what ``table`` holds.

    Only buckets with a later row are rewritten. The reported watermark is the table's
    before the load.
    """
    current = table.read()
    watermark = high_watermark(current)
    # Counted with a separate one-column aggregate: an observed metric is not
    # reliably delivered inside a streaming micro-batch.
    dropped = feed.select("id").agg(F.count_if(~F.coalesce(valid_id(F.col("id")), F.lit(False)))).first()[0]
    table.upsert(later_arrivals(current, raw_envelope(clean_batch(feed), loaded_at)))
    return LoadReport(as_utc(watermark), int(dropped or 0))


def export_file_number(file_name):
    return F.regexp_extract(file_name, r"-(\d+)\.json$", 1).try_cast("bigint")


def clean_export(feed: DataFrame) -> DataFrame:
    """Valid ids only; per id the last occurrence ordering files by their number, then position."""
    return (
        feed.filter(valid_id(F.col("id")))
        .groupBy("id")
        .agg(
            F.max_by(
                F.struct("file_name", "data"),
                F.struct(export_file_number(F.col("file_name")), F.col("file_name"), F.col("file_pos")),
            ).alias("r")
        )
        .select("id", F.col("r.data").alias("data"), F.col("r.file_name").alias("source_file"))
    )


def load_export_files(table: BucketedTable, feed: DataFrame, loaded_at: dt.datetime) -> None:
    """First (or repeated) load of reservation-system export records, upserted by id."""
    batch = clean_export(feed).withColumn("last_processed_at", F.lit(loaded_at).cast("timestamp"))
    current, compared = table.read(), ["id", "data", "source_file"]
    if current is not None:
        batch = batch.join(current.select(*compared), compared, "left_anti")
    batch = materialize(batch.select(*EXPORT_RAW_COLUMNS))
    table.replace(batch, batch)


def newer_documents(stored: DataFrame | None, fresh: DataFrame, version: Column) -> DataFrame:
    """Documents of ``fresh`` with a greater ``version`` than the stored one of their id, or without one."""
    if stored is None:
        return fresh
    before = stored.select("id", version.alias("_stored"))
    newer = F.col("_stored").isNull() | (version > F.col("_stored"))
    return fresh.join(before, "id", "left").filter(newer).select(*fresh.columns)


def commerce_current_from_raw(raw: DataFrame) -> DataFrame:
    """Raw-table rows in the shape of a landed feed (one row per id)."""
    return raw.select("id", F.col("last_processed_at").alias("fetched_at"), "position", "data")


def median_fetch_time(feed: DataFrame) -> int:
    """Median ``fetched_at`` (epoch microseconds): a cut between two loads.

    Exact: Spark counts the rows of each distinct fetch time and takes the middle one.
    """
    middle = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY unix_micros(fetched_at))")
    return int(feed.agg(middle).first()[0])


def newer_than_staged(raw: DataFrame, staged: DataFrame | None, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Raw rows loaded strictly after the greatest load time already staged."""
    floor = dt.datetime.combine(settings.empty_load_floor, dt.time(), tzinfo=dt.timezone.utc)
    last = high_watermark(staged, "load_ts") if staged is not None else None
    bound = last if last is not None else int(floor.timestamp()) * 1_000_000
    return raw.filter(F.col("last_processed_at") > instant(bound))


def latest_per_key(df: DataFrame, keys: list[str], updated: str, loaded: str) -> DataFrame:
    """One row per key: latest ``updated`` (NULL counts as latest), then latest ``loaded``."""
    order = F.struct(F.col(updated).isNull(), F.col(updated), F.col(loaded))
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*[c for c in df.columns if c not in keys]), order).alias("r"))
        .select(*keys, "r.*")
    )


def late_window_start(items: DataFrame, days: int) -> int | None:
    """Greatest order update time of a build minus the late-update lookback (epoch µs)."""
    latest = high_watermark(items, "order_updated_at")
    return None if latest is None else latest - days * 86_400_000_000


def orders_updated_since(current_orders: DataFrame, since: int) -> DataFrame:
    """Current orders whose ``updatedAt`` is at or after ``since`` (inclusive)."""
    return current_orders.filter(utc_instant(F.col("doc.updatedAt")) >= instant(since))

