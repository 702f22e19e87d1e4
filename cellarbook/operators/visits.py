"""Tasting visits linked to what the visitors bought on the same day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _folded(text: Column) -> Column:
    """Text without case and outer white space; NULL if nothing is left.

    Upper case comes first, since some letters, like the sharp s, only agree there. Spark
    would drop it if lower case followed directly.
    """
    return F.nullif(F.lower(F.regexp_replace(F.upper(text), r"(?U)^\s+|\s+$", "")), F.lit(""))


def _key(kind: str, first: Column, second: Column) -> Column:
    """What a visit and a customer share, or NULL if either part is missing."""
    key = F.struct(F.lit(kind).alias("kind"), first.alias("first"), second.alias("second"))
    return F.when(first.isNotNull() & second.isNotNull(), key)


def _email_key() -> Column:
    return _key("email", _folded(F.col("email")), F.lit(""))


def _name_key() -> Column:
    return _key("name", _folded(F.col("first_name")), _folded(F.col("last_name")))


def visit_purchases(visits: DataFrame, customers: DataFrame, emails: DataFrame, orders: DataFrame, channel: str = "POS") -> DataFrame:
    """Per visit, its customers and their orders of that day in the shop.

    Customers are found by email and, where no email matches, by first and last name.
    They and their orders are added up per email or name and day first, so that a
    shared address or a common name never multiplies visits by customers.
    """
    keys = emails.select(_email_key().alias("key"), "customer_id").unionByName(
        customers.select(_name_key().alias("key"), "customer_id")
    )
    keys = keys.filter("key is not null and customer_id is not null").distinct()
    found = keys.groupBy("key").agg(F.count("*").alias("customers"))
    sales = orders.filter(F.col("channel") == channel).groupBy("customer_id", "order_date_key").agg(
        F.count("*").alias("orders"), F.sum("subtotal").alias("subtotal")
    )
    bought = keys.join(sales, "customer_id").groupBy("key", F.col("order_date_key").alias("visit_date")).agg(
        F.sum("orders").alias("orders"), F.sum("subtotal").alias("subtotal")
    )
    # A visit without an email or name gets a key of its own, which spreads such visits over all tasks.
    own = _key("none", F.coalesce(F.col("reservation_id").cast("string"), F.lit("")), F.lit(""))
    rows = visits.select(
        "reservation_id", "visit_date", "attribution",
        F.coalesce(_email_key(), own).alias("email_key"), F.coalesce(_name_key(), own).alias("name_key"),
    )
    for kind in ("email", "name"):
        known = found.select(F.col("key").alias(f"{kind}_key"), F.col("customers").alias(f"by_{kind}"))
        rows = rows.join(known, f"{kind}_key", "left")
    by_email = F.col("by_email").isNotNull()
    rows = rows.select(
        "reservation_id", "visit_date", "attribution",
        F.when(by_email, "email").when(F.col("by_name").isNotNull(), "name").alias("matched_by"),
        F.coalesce("by_email", "by_name", F.lit(0)).alias("customers"),
        F.when(by_email, F.col("email_key")).otherwise(F.col("name_key")).alias("key"),
    )
    return rows.join(bought, ["key", "visit_date"], "left").select(
        "reservation_id", "visit_date", "attribution", "matched_by", "customers",
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("subtotal", F.lit(0)).cast("decimal(18,2)").alias("subtotal"),
    )
