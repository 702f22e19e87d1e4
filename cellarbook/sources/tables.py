"""Access to the Parquet tables of a warehouse folder.

A folder holds one ``<name>.parquet`` per table: the six landed feeds and the
hand-kept lookups. Jobs receive the folder as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellarbook.session import materialize

COMMERCE_FEEDS = ("order_feed", "customer_feed", "membership_feed", "product_feed")
EXPORT_FEEDS = ("guest_feed", "reservation_feed")
FEEDS = COMMERCE_FEEDS + EXPORT_FEEDS

# Entity key of each commerce feed in the source API.
ENTITY_OF_FEED = {
    "order_feed": "orders",
    "customer_feed": "customers",
    "membership_feed": "clubMemberships",
    "product_feed": "products",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a warehouse folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread_rows(feed: DataFrame) -> DataFrame:
    """A written copy of a feed whose rows are dealt evenly to files.

    A scan has one task per row group at most, and a feed of millions of documents may
    come in a few groups. Parsing them costs far more than moving their text once. The
    copy is written because Spark moves filters, which parse too, before an exchange.
    """
    return materialize(feed.repartition("id", "data"))
