"""Staff and product reports: associate leaderboard, vintage depletion, house accounts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.config import DEFAULT_SETTINGS, Settings
from cellarbook.functions import periods as P
from cellarbook.operators.star import MONEY


def associate_leaderboard(
    staged_orders: DataFrame, staged_items: DataFrame, staged_memberships: DataFrame, as_of: dt.date,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Per associate name, month and fiscal-year-to-date sales, tips, bottles and signups.

    The month window runs from the first of ``as_of``'s month to its last
    day, exclusive; the fiscal window from the fiscal year's start up to and
    including ``as_of``'s midnight, and so with the signups dated ``as_of``.
    Anyone with an order or any signup in either window is listed, with zeros
    where they have none; cancelled signups are not counted.
    """
    s = settings.fiscal_start_month
    m_start, m_end = P.month_start(as_of), P.month_end(as_of)
    fy_start = P.fiscal_year_start(as_of, s)
    lo = min(m_start, fy_start)

    def month(ts: Column) -> Column:
        return (ts >= F.lit(m_start)) & (ts < F.lit(m_end))

    def fytd(ts: Column) -> Column:
        return (ts >= F.lit(fy_start)) & (ts <= F.lit(as_of))

    orders = staged_orders.filter(
        F.col("associate_name").isNotNull() & (F.col("paid_at") >= F.lit(lo)) & (F.col("paid_at") <= F.lit(max(m_end, as_of)))
    )
    sales = orders.groupBy(F.col("associate_name").alias("name")).agg(
        F.sum(F.when(month(F.col("paid_at")), F.col("subtotal"))).alias("revenue"),
        F.sum(F.when(month(F.col("paid_at")), F.col("tip_total"))).alias("tips"),
        F.count_if(month(F.col("paid_at"))).alias("orders"),
        F.sum(F.when(fytd(F.col("paid_at")), F.col("subtotal"))).alias("revenue_fytd"),
        F.sum(F.when(fytd(F.col("paid_at")), F.col("tip_total"))).alias("tips_fytd"),
        F.count_if(fytd(F.col("paid_at"))).alias("orders_fytd"),
    )
    wine = staged_items.filter(
        (F.col("item_type") == "Wine") & F.col("associate_name").isNotNull()
        & (F.col("paid_at") >= F.lit(lo)) & (F.col("paid_at") <= F.lit(max(m_end, as_of)))
    )
    bottles = wine.groupBy(F.col("associate_name").alias("name")).agg(
        F.sum(F.when(month(F.col("paid_at")), F.col("quantity"))).alias("bottles"),
        F.sum(F.when(fytd(F.col("paid_at")), F.col("quantity"))).alias("bottles_fytd"),
    )
    signup = F.col("signup_date")
    members = staged_memberships.filter(
        F.col("associate_name").isNotNull() & (month(signup) | fytd(signup))
    )
    live = F.col("cancel_date").isNull()
    signups = members.groupBy(F.col("associate_name").alias("name")).agg(
        F.count_if(month(signup) & live).alias("club_signups"),
        F.count_if(fytd(signup) & live).alias("club_signups_fytd"),
    )
    names = (
        sales.filter((F.col("orders") > 0) | (F.col("orders_fytd") > 0)).select("name")
        .union(signups.select("name"))
        .distinct()
    )
    j = names.join(sales, "name", "left").join(bottles, "name", "left").join(signups, "name", "left")
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    def cents(c: str) -> Column:
        return (z(c).cast("decimal(20,0)") / 100).cast(MONEY)

    def aov(rev: str, n: str) -> Column:
        return F.when(z(n) > 0, F.round(z(rev).cast("decimal(20,2)") / 100 / z(n), 2)).otherwise(F.lit(0)).cast(MONEY)

    return j.select(
        "name",
        F.lit(m_start).alias("month_start"),
        F.lit(m_end).alias("month_end"),
        F.lit(fy_start).alias("fy_start"),
        F.lit(as_of).alias("fy_end"),
        cents("revenue").alias("revenue"),
        cents("tips").alias("tips"),
        aov("revenue", "orders").alias("aov"),
        z("bottles").cast("bigint").alias("bottles"),
        z("club_signups").cast("bigint").alias("club_signups"),
        cents("revenue_fytd").alias("revenue_fytd"),
        cents("tips_fytd").alias("tips_fytd"),
        aov("revenue_fytd", "orders_fytd").alias("aov_fytd"),
        z("bottles_fytd").cast("bigint").alias("bottles_fytd"),
        z("club_signups_fytd").cast("bigint").alias("club_signups_fytd"),
    ).orderBy(F.col("revenue").desc(), "name")


# Catalogue states that count as a live or planned vintage.
VINTAGE_STATUSES = (("Available", "active"), ("Draft", "planning"))


def vintage_depletion(
    variant_dim: DataFrame, products: DataFrame, lines: DataFrame, as_of: dt.date
) -> DataFrame:
    """Club and non-club sales and depletion rates per available or draft wine variant.

    Sales are aggregated per SKU before they meet the variant list, so a hot
    SKU is reduced map-side; the variant list is the (small) catalogue. Only
    wine lines count, and the thirty-day window includes its first day.
    """
    status = F.when(
        (F.col("web_status") == "Available") | (F.col("admin_status") == "Available"), F.lit("active")
    ).when((F.col("web_status") == "Draft") | (F.col("admin_status") == "Draft"), F.lit("planning"))
    prods = products.select(
        "product_id", F.col("title").alias("product_title"), status.alias("vintage_status"),
        F.col("created_at").alias("vintage_created_at"), F.col("updated_at").alias("vintage_updated_at"),
    )
    variants = (
        variant_dim.filter(
            (F.col("product_type") == "Wine") & F.col("wine_type").isNotNull()
            & F.col("vintage").isNotNull() & F.col("sku").isNotNull()
        )
        .select("variant_id", "product_id", "sku", "wine_type", "varietal", "vintage")
        .join(prods, "product_id")
        .filter(F.col("vintage_status").isNotNull())
    )
    since = as_of - dt.timedelta(days=30)
    sold = lines.filter((F.col("item_type") == "Wine") & F.col("paid_date").isNotNull() & (F.col("paid_date") <= F.lit(as_of)))
    club = F.coalesce(F.col("channel") == "Club", F.lit(False))
    # Reduce to one row per SKU and order first: order counts become plain
    # counts and only the selling-day count needs a distinct aggregate.
    per_order = sold.groupBy("sku", "order_id", club.alias("club"), "paid_date").agg(
        F.sum("quantity").alias("qty")
    )
    c, r = F.col("club"), F.col("paid_date") >= F.lit(since)
    per_sku = per_order.groupBy("sku").agg(
        F.sum(F.when(c, F.col("qty"))).alias("club_bottles_sold"),
        F.count_if(c).alias("club_orders"),
        F.sum(F.when(~c, F.col("qty"))).alias("cumulative_bottles_sold"),
        F.count_if(~c).alias("total_orders"),
        F.sum(F.when(~c & r, F.col("qty"))).alias("recent_bottles_sold_30d"),
        F.count_distinct(F.when(~c & r, F.col("paid_date"))).alias("days_with_sales_30d"),
        F.min(F.when(~c, F.col("paid_date"))).alias("first_sale_date"),
        F.max(F.when(~c, F.col("paid_date"))).alias("last_sale_date"),
    )
    j = variants.join(per_sku, "sku", "left")
    release = F.coalesce(F.col("first_sale_date"), F.to_date("vintage_created_at"))
    days = F.greatest(F.datediff(F.lit(as_of), release), F.lit(0))
    def z(col: str) -> Column:
        return F.coalesce(F.col(col), F.lit(0))

    def rate(n: Column, d: Column) -> Column:
        return F.when((n > 0) & (d > 0), F.round(n.cast("decimal(20,4)") / d, 2)).otherwise(F.lit(0)).cast("decimal(18,2)")

    return j.select(
        "variant_id", "sku", "product_title", "wine_type", "varietal", "vintage", "vintage_status",
        z("club_bottles_sold").cast("bigint").alias("club_bottles_sold"),
        z("club_orders").cast("bigint").alias("club_orders"),
        z("cumulative_bottles_sold").cast("bigint").alias("cumulative_bottles_sold"),
        z("total_orders").cast("bigint").alias("total_orders"),
        z("recent_bottles_sold_30d").cast("bigint").alias("recent_bottles_sold_30d"),
        z("days_with_sales_30d").cast("bigint").alias("days_with_sales_30d"),
        "first_sale_date", "last_sale_date",
        release.alias("effective_release_date"),
        days.alias("days_since_release"),
        rate(z("recent_bottles_sold_30d"), F.lit(30)).alias("daily_depletion_rate_30d"),
        rate(z("cumulative_bottles_sold"), days).alias("daily_depletion_rate_since_release"),
        F.lit(as_of).alias("calculation_date"),
    )


def house_account_sales(
    staged_items: DataFrame, customer_dim: DataFrame, as_of: dt.date,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fiscal-year-to-date quantities sold to house accounts, by product and SKU.

    House accounts are customers whose primary email ends with the house
    domain; they are a handful of rows, so the planner broadcasts them.
    The window ends at ``as_of``'s midnight.
    """
    start = P.fiscal_year_start(as_of, settings.fiscal_start_month)
    house = customer_dim.filter(F.col("primary_email").endswith(settings.house_account_domain)).select(
        "customer_id", F.col("primary_email").alias("email"), "first_name", "last_name"
    )
    lines = staged_items.filter((F.col("paid_at") >= F.lit(start)) & (F.col("paid_at") < F.lit(as_of)))
    return (
        lines.join(house, "customer_id")
        .groupBy("email", "first_name", "last_name", "product_title", "sku")
        .agg(F.sum("quantity").cast("bigint").alias("quantity"))
    )
