"""Current documents and staged tables that are kept between loads.

Every feed has a table of current documents. A load merges its usable rows into it:
a row replaces the stored version of its id only if it ranks after it, and a row with
an unusable id or document replaces nothing. Staged tables follow the documents and
replace the rows of changed ids, so a load costs what it brings and not what is stored.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cellarbook.config import DEFAULT_SETTINGS, Settings
from cellarbook.operators import incremental, quality
from cellarbook.operators.current import commerce_version, export_version
from cellarbook.plans.warehouse import Warehouse
from cellarbook.session import materialize
from cellarbook.sources.buckets import BucketedTable, follow
from cellarbook.sources.tables import COMMERCE_FEEDS

# Table of current documents of each feed, and the staged tables made from it with their keys.
DOCUMENTS = {
    "order_feed": "current_orders",
    "customer_feed": "current_customers",
    "membership_feed": "current_memberships",
    "product_feed": "current_products",
    "guest_feed": "current_guests",
    "reservation_feed": "current_reservations",
}
STAGED = {
    "order_feed": {"orders": "order_id", "order_items": "order_id"},
    "customer_feed": {"customers": "customer_id"},
    "membership_feed": {"memberships": "membership_id"},
    "product_feed": {"products": "product_id"},
}


def documents(spark: SparkSession, root: str, feed: str) -> BucketedTable:
    return BucketedTable(spark, f"{root.rstrip('/')}/{DOCUMENTS[feed]}")


def load_documents(spark: SparkSession, root: str, feed: str, rows: DataFrame) -> DataFrame:
    """Merge landed rows into the feed's current documents; returns the load's own current documents."""
    name, table = DOCUMENTS[feed], documents(spark, root, feed)
    fresh = materialize(getattr(Warehouse(spark, "", overrides={feed: rows}), name))
    version = commerce_version() if feed in COMMERCE_FEEDS else export_version()
    stored = table.read()
    newer = fresh if stored is None else materialize(incremental.newer_documents(stored, fresh, version))
    table.replace(newer, newer)
    return fresh


def restage(spark: SparkSession, root: str, feed: str, settings: Settings = DEFAULT_SETTINGS) -> dict[str, DataFrame]:
    """Bring the feed's staged tables up to date; returns them and the current documents by name."""
    source = documents(spark, root, feed)
    tables = {DOCUMENTS[feed]: source.read()}
    for name, key in STAGED.get(feed, {}).items():
        target = BucketedTable(spark, f"{root.rstrip('/')}/staged_{name}", key)

        def build(rows: DataFrame, name: str = name) -> DataFrame:
            w = Warehouse(spark, "", settings)
            w.pin(DOCUMENTS[feed], rows)
            return getattr(w, name)

        follow(source, target, build)
        tables[name] = target.read()
    return tables


class LoadCounts(NamedTuple):
    """What one load did to a feed's documents."""

    new_ids: int
    replaced_ids: int
    staged_ids: int


def load_and_count(spark: SparkSession, root: str, feed: str, rows: DataFrame) -> LoadCounts:
    """Load a feed's rows, put the unusable ones into the quarantine table, and count what was new.

    An id counts as replaced when it was stored before and the load has a usable row of
    it, whether or not that row is the later one.
    """
    bad = quality.quarantine(rows, feed, feed in COMMERCE_FEEDS).drop("feed")
    bad.write.mode("append").parquet(f"{root.rstrip('/')}/quarantine/feed={feed}")  # one writer per folder
    before = documents(spark, root, feed).read()
    ids = load_documents(spark, root, feed, rows).select("id")
    known = ids.join(before.select("id"), "id", "left_semi").count() if before is not None else 0
    stored = before.count() if before is not None else 0
    new = ids.count() - known
    return LoadCounts(new, known, stored + new)
