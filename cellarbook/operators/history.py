"""What changed and when: restated sales, profile spans and buyers over rolling windows."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.functions import documents as D
from cellarbook.functions.text import valid_id
from cellarbook.functions.time import local_wall_clock, utc_instant
from cellarbook.operators.star import to_currency

ORDER_SALE = "orderPaidDate string, updatedAt string, subTotal string"
PROFILE = ["first_name", "last_name", "city", "state_code", "zip_code", "email_marketing_status", "has_account"]


# --------------------------------------------------------------------------- restated sales

def sale_versions(feeds: list[DataFrame], tz: str) -> DataFrame:
    """Sales date and amount of every order after each load that fetched it.

    All rows fetched at one moment are a load. Of several rows of an order in a load
    the usual order of versions decides, and a full tie goes to the later feed. An
    unpaid order has neither date nor amount.
    """
    rows = reduce(DataFrame.unionByName, [
        feed.select("id", "fetched_at", "position", "data", F.lit(place).alias("feed")) for place, feed in enumerate(feeds)
    ])
    rows = rows.filter(valid_id(F.col("id")) & D.is_json_object(F.col("data")))
    rows = rows.withColumn("doc", D.parse(F.col("data"), f"{ORDER_SALE}, `{D.CORRUPT}` string"))
    day = F.to_date(local_wall_clock(F.col("doc.orderPaidDate"), tz))
    amount = F.when(day.isNotNull(), to_currency(D.cents_or_zero(F.col("doc.subTotal"))))
    updated = utc_instant(F.col("doc.updatedAt"))
    sale = F.struct(day.alias("sales_date"), amount.cast("decimal(18,2)").alias("amount"))
    last = F.max_by(sale, F.struct("position", updated.isNull(), updated, "feed")).alias("sale")
    return rows.groupBy(F.col("id").alias("order_id"), F.col("fetched_at").alias("loaded_at")).agg(last).select(
        "order_id", "loaded_at", "sale.*"
    )


def sale_differences(versions: DataFrame, before: DataFrame | None) -> DataFrame:
    """Signed changes of the daily totals: the old amount leaves its day, the new one enters its own.

    ``before`` has the stored version of the orders. Returns ``loaded_at``,
    ``sales_date``, ``orders_changed`` and ``change_amount``.
    """
    rows = versions.withColumn("stored", F.lit(False))
    if before is not None:
        rows = rows.unionByName(before.withColumn("stored", F.lit(True)))
    by_load = Window.partitionBy("order_id").orderBy(F.desc("stored"), "loaded_at")
    sale = F.struct("sales_date", "amount")
    rows = rows.withColumn("old", F.lag(sale).over(by_load)).filter(~F.col("stored"))
    same_day = F.col("old.sales_date").eqNullSafe(F.col("sales_date"))

    def change(day: Column, amount: Column) -> Column:
        return F.struct(day.alias("sales_date"), amount.cast("decimal(18,2)").alias("amount"))

    moved = F.array(change(F.col("old.sales_date"), -F.col("old.amount")), change(F.col("sales_date"), F.col("amount")))
    corrected = F.array(change(F.col("sales_date"), F.col("amount") - F.col("old.amount")))
    changes = F.when(~same_day, moved).when(F.col("amount") != F.col("old.amount"), corrected)
    return (
        rows.select("loaded_at", F.explode(changes).alias("c"))
        .filter("c.sales_date is not null")
        .groupBy("loaded_at", "c.sales_date")
        .agg(F.count("*").alias("orders_changed"), F.sum("c.amount").cast("decimal(18,2)").alias("change_amount"))
    )


# --------------------------------------------------------------------------- profile spans

def profile_spans(versions: DataFrame) -> DataFrame:
    """Spans of time in which a customer's profile stayed as it was.

    ``versions`` has a staged customer row per id and load. Neighbouring loads with the
    same profile form a span; it ends where the next begins, and the last one is open.
    """
    by_time = Window.partitionBy("customer_id").orderBy("load_ts")
    state = F.struct(*PROFILE)
    starts = versions.select("customer_id", *PROFILE, "load_ts", F.lag(state).over(by_time).alias("before"))
    starts = starts.filter(F.col("before").isNull() | ~F.col("before").eqNullSafe(state))
    return starts.select(
        "customer_id",
        F.row_number().over(by_time).alias("version"),
        *PROFILE,
        F.col("load_ts").alias("valid_from"),
        F.lead("load_ts").over(by_time).alias("valid_to"),
    )


# --------------------------------------------------------------------------- rolling buyers

def rolling_buyers(order_fact: DataFrame, first: dt.date, last: dt.date, windows: tuple[int, ...] = (1, 28, 90, 365)) -> DataFrame:
    """Distinct buyers of the last 1, 28, 90 ... days, for every day and channel (null: all orders).

    A purchase makes its buyer count from that day until the window has passed or the
    buyer's next purchase takes over. So each purchase day adds one and takes one away,
    and running sums over the days are exact distinct counts.
    """
    scope = F.struct(F.lit(True).alias("all"), F.lit(None).cast("string").alias("channel"))
    own = F.struct(F.lit(False).alias("all"), F.col("channel"))
    bought = order_fact.filter("customer_id is not null and order_date_key is not null")
    days = bought.select(
        F.explode(F.when(F.col("channel").isNull(), F.array(scope)).otherwise(F.array(scope, own))).alias("scope"),
        "customer_id",
        F.col("order_date_key").alias("day"),
    ).distinct()
    following = F.lead("day").over(Window.partitionBy("scope", "customer_id").orderBy("day"))
    days = days.withColumn("next", following)
    steps = [F.struct(F.col("day"), *[F.lit(1).alias(f"b{w}") for w in windows])]
    for w in windows:
        until = F.least(F.col("next"), F.date_add("day", w))
        steps.append(F.struct(until.alias("day"), *[F.lit(-1 if v == w else 0).alias(f"b{v}") for v in windows]))
    changes = days.select("scope", F.explode(F.array(*steps)).alias("s")).groupBy("scope", "s.day").agg(
        *[F.sum(f"s.b{w}").alias(f"b{w}") for w in windows]
    )
    every_day = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")
    spine = changes.select("scope").distinct().select("scope", every_day, *[F.lit(0).cast("long").alias(f"b{w}") for w in windows])
    changes = changes.unionByName(spine).groupBy("scope", "day").agg(*[F.sum(f"b{w}").alias(f"b{w}") for w in windows])
    so_far = Window.partitionBy("scope").orderBy("day")  # one row per day
    counts = [F.sum(f"b{w}").over(so_far).alias(f"buyers_{w}") for w in windows]
    return changes.select(F.col("day").alias("activity_date"), "scope.channel", *counts).filter(
        F.col("activity_date").between(F.lit(first), F.lit(last))
    )
