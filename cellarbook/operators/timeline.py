"""Orders and club steps of each customer in order of time, stored for quick lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.operators.star import to_currency

# Bytes of a Parquet row group; a lookup reads one or two of them.
ROW_GROUP = 8 << 20


def customer_events(orders: DataFrame, memberships: DataFrame, holds: DataFrame) -> DataFrame:
    """Dated events of customers: paid orders, club signups and cancellations, starts and ends of holds.

    ``holds`` are facts with date keys. Events without a date or a customer are left out.
    """
    def event(kind: str, day: str, source: str) -> Column:
        return F.struct(F.lit(kind).alias("event_type"), F.col(day).alias("event_date"), F.col(source).alias("source_id"))

    no_amount = F.lit(None).cast("decimal(18,2)").alias("amount")
    paid = orders.select(
        "customer_id", F.lit("order").alias("event_type"), F.to_date("paid_at").alias("event_date"),
        F.col("order_id").alias("source_id"), to_currency(F.col("total")).cast("decimal(18,2)").alias("amount"),
    )
    steps = F.array(event("club_signup", "signup_date", "membership_id"), event("club_cancel", "cancel_date", "membership_id"))
    club = memberships.select("customer_id", F.explode(steps).alias("e")).select("customer_id", "e.*", no_amount)
    ends = F.array(event("hold_start", "start_date_key", "hold_id"), event("hold_end", "end_date_key", "hold_id"))
    held = holds.join(memberships.select("membership_id", "customer_id"), "membership_id")
    held = held.select("customer_id", F.explode(ends).alias("e")).select("customer_id", "e.*", no_amount)
    return paid.unionByName(club).unionByName(held).filter("customer_id is not null and event_date is not null")


def customer_timeline(events: DataFrame) -> DataFrame:
    """Number the events of each customer by date, type and source id, with the days since the one before.

    Events are numbered within a month, and the months' counts give where each month
    begins. So a customer with very many events is spread over as many tasks as months.
    """
    month = F.trunc("event_date", "month").alias("month")
    in_month = Window.partitionBy("customer_id", "month").orderBy("event_date", "event_type", "source_id")
    months = events.groupBy("customer_id", month).agg(F.count("*").alias("n"), F.max("event_date").alias("last"))
    by_month = Window.partitionBy("customer_id").orderBy("month")
    months = months.select(
        "customer_id", "month", (F.sum("n").over(by_month) - F.col("n")).alias("earlier"), F.lag("last").over(by_month).alias("last")
    )
    numbered = events.select("*", month).select(
        "*", F.row_number().over(in_month).alias("i"), F.lag("event_date").over(in_month).alias("before")
    )
    return numbered.join(months, ["customer_id", "month"]).select(
        "customer_id",
        (F.col("earlier") + F.col("i")).alias("event_number"),
        "event_date",
        "event_type",
        "source_id",
        "amount",
        F.date_diff("event_date", F.coalesce("before", "last")).alias("days_since_previous"),
    )


def write_clustered(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Write ``df`` sorted by ``keys`` over all files and read it back.

    A filter on the first key then skips every file and row group whose range of values lacks it.
    """
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered.write.option("parquet.block.size", ROW_GROUP).parquet(path)
    return df.sparkSession.read.parquet(path)
