"""Customer analytics: purchase metrics, preferences, RFM scores and segments.

Every job is keyed by ``customer_id`` and built from grouped aggregates, so
each shuffles once on the customer key with partial aggregation before the
exchange. Distinct counts of orders are taken by first reducing lines to
``(customer, order)`` rows rather than by ``count(distinct ...)``, which Spark
would evaluate by expanding every row once per distinct aggregate.

"Wine lines" are order lines of a known customer with a paid date whose item
type is ``Wine``; their spend is the line subtotal.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.functions.ranking import exact_ntile
from cellarbook.operators.star import MONEY, to_currency
from cellarbook.session import materialize

# Wine price tiers by unit price: (name, lower bound inclusive), cheapest first.
PRICE_TIERS = (("Value", 0), ("Mid", 95), ("Premium", 125), ("Luxury", 175))

# Wine colours reported as such; anything else is 'Unknown'.
KNOWN_COLOURS = ("Red", "White", "Rosé", "Sparkling")

# Rural-urban commuting area code ranges: (low, high, category, market type).
RUCA_CLASSES = (
    (1, 3, "Metropolitan", "Major Metro"),
    (4, 6, "Micropolitan", "Mid-Size Market"),
    (7, 9, "Small Town", "Small Market"),
    (10, 10, "Rural", "Rural Market"),
)

# Seasonal labels in report order: (label, colour, months). The year-round
# label needs a wine purchase in each of the four seasons below.
SEASONAL_LABELS = (
    ("Summer Rosé", "Rosé", (5, 6, 7, 8)),
    ("Summer Whites", "White", (5, 6, 7, 8)),
    ("Holiday/Winter Reds", "Red", (10, 11, 12, 1, 2)),
    ("Holiday Sparkling", "Sparkling", (11, 12, 1)),
    ("Valentine's Sparkling", "Sparkling", (2,)),
    ("Spring Whites", "White", (3, 4, 5)),
    ("Fall Reds", "Red", (9, 10, 11)),
)
SEASONS = ((12, 1, 2), (3, 4, 5), (6, 7, 8), (9, 10, 11))


def _ratio(num: Column, den: Column, places: int, out_type: str) -> Column:
    """``num / den`` rounded; NULL when either side is zero or NULL."""
    n = F.nullif(num, F.lit(0)).cast("decimal(28,8)")
    d = F.nullif(den, F.lit(0)).cast("decimal(28,8)")
    return F.round(n / d, places).cast(out_type)


def wine_lines(lines: DataFrame) -> DataFrame:
    """Wine lines of known customers with a paid date."""
    return lines.filter(
        F.col("customer_id").isNotNull()
        & F.col("paid_date").isNotNull()
        & (F.col("item_type") == "Wine")
    )


def customer_ltv(staged_customers: DataFrame, order_fact: DataFrame) -> DataFrame:
    """Lifetime orders, order total and latest paid date of every customer."""
    per = (
        order_fact.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("order_id").alias("order_count"),
            F.sum("order_total").cast(MONEY).alias("lifetime_total"),
            F.max("order_date_key").alias("last_order_date"),
        )
    )
    return staged_customers.select("customer_id").join(per, "customer_id", "left").select(
        "customer_id",
        F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
        "lifetime_total",
        "last_order_date",
    )


def customer_geography(staged_customers: DataFrame, zip_ruca: DataFrame) -> DataFrame:
    """Customers with a usable postal code and their rural-urban market class.

    The ZIP lookup holds one row per postal code, a fixed national list, so the
    planner broadcasts it when it fits the broadcast threshold.
    """
    zips = zip_ruca.select(F.col("zip_code").alias("zip5"), F.col("primary_ruca").cast("int"))
    kept = staged_customers.filter(F.length(F.trim(F.col("zip_code"))) >= 5).select(
        "customer_id", F.substring("zip_code", 1, 5).alias("zip5")
    )
    code = F.col("primary_ruca")
    category = F.lit(None).cast("string")
    market = F.lit("Unknown Market")
    for low, high, cat, mkt in reversed(RUCA_CLASSES):
        category = F.when(code.between(low, high), F.lit(cat)).otherwise(category)
        market = F.when(code.between(low, high), F.lit(mkt)).otherwise(market)
    return kept.join(zips, "zip5", "left").select(
        "customer_id", "zip5", "primary_ruca", category.alias("ruca_category"), market.alias("market_type")
    )


def customer_purchase_metrics(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Recency over all lines; twelve-month and lifetime wine order metrics.

    Lines are reduced to one row per ``(customer, order)`` first, so order
    counts are plain counts of the second aggregate.
    """
    since = F.add_months(F.lit(as_of), -12)
    wine = F.col("item_type") == "Wine"
    known = lines.filter(F.col("customer_id").isNotNull() & F.col("paid_date").isNotNull())
    per_order = known.groupBy("customer_id", "order_id").agg(
        F.min("paid_date").alias("first_date"),
        F.max("paid_date").alias("last_date"),
        F.max(F.when(wine, F.lit(1))).alias("has_wine"),
        F.max(F.when(wine & (F.col("paid_date") >= since), F.lit(1))).alias("has_wine_12m"),
        F.sum(F.when(wine, F.col("product_subtotal"))).alias("wine_revenue"),
        F.sum(F.when(wine & (F.col("paid_date") >= since), F.col("product_subtotal"))).alias("wine_revenue_12m"),
        F.sum(F.when(wine, F.col("quantity"))).alias("wine_units"),
        F.sum(F.when(wine, F.col("unit_price"))).alias("wine_price_sum"),
        F.count(F.when(wine, F.col("unit_price"))).alias("wine_price_n"),
    )
    per = per_order.groupBy("customer_id").agg(
        F.min("first_date").alias("first_purchase_date"),
        F.max("last_date").alias("last_purchase_date"),
        F.count("has_wine_12m").alias("orders_12m"),
        F.sum("wine_revenue_12m").alias("revenue_12m"),
        F.count("has_wine").alias("lifetime_orders"),
        F.sum("wine_revenue").alias("lifetime_revenue"),
        F.sum("wine_units").alias("lifetime_units"),
        F.sum("wine_price_sum").alias("price_sum"),
        F.sum("wine_price_n").alias("price_n"),
    )
    return per.select(
        "customer_id",
        "first_purchase_date",
        "last_purchase_date",
        F.datediff(F.lit(as_of), F.col("last_purchase_date")).alias("recency_days"),
        F.col("orders_12m").cast("bigint"),
        F.col("revenue_12m").cast(MONEY),
        _ratio(F.col("revenue_12m"), F.col("orders_12m"), 2, MONEY).alias("aov_12m"),
        F.col("lifetime_orders").cast("bigint"),
        F.col("lifetime_revenue").cast(MONEY),
        F.col("lifetime_units").cast("bigint"),
        _ratio(F.col("lifetime_units"), F.col("lifetime_orders"), 2, MONEY).alias("units_per_order"),
        _ratio(F.col("price_sum"), F.col("price_n"), 2, MONEY).alias("avg_unit_price"),
    )


CHANNELS = (("pos_orders", "POS"), ("club_orders", "Club"), ("web_orders", "Web"), ("inbound_orders", "Inbound"))
DELIVERIES = (("pickup_orders", "Pickup"), ("carry_out_orders", "Carry Out"), ("ship_orders", "Ship"))


def _preference(counts: list[tuple[str, str]], mixed: str) -> Column:
    total = sum((F.col(c) for c, _ in counts), F.lit(0))
    out = F.when(total > 0, F.lit(mixed)).otherwise(F.lit("Unknown"))
    for c, label in reversed(counts):
        out = F.when(F.col(c) > total - F.col(c), F.lit(label)).otherwise(out)
    return out


def customer_channel_mix(order_fact: DataFrame) -> DataFrame:
    """Orders per channel and delivery method with the preferred ones.

    A preference needs more orders than the other listed categories combined.
    The order fact has one row per order, so conditional counts are distinct.
    """
    aggs = [F.count_if(F.col("channel") == v).alias(c) for c, v in CHANNELS]
    aggs += [F.count_if(F.col("delivery_method") == v).alias(c) for c, v in DELIVERIES]
    aggs.append(F.count_if(F.col("payment_status") == "Paid").alias("paid_orders"))
    per = order_fact.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(*aggs)
    return per.select(
        "customer_id",
        *[F.col(c).cast("bigint") for c, _ in CHANNELS + DELIVERIES],
        F.col("paid_orders").cast("bigint"),
        _preference(list(CHANNELS), "Multi-Channel").alias("preferred_channel"),
        _preference(list(DELIVERIES), "Multi-Delivery").alias("preferred_delivery"),
    )


def customer_primary_associate(staged_items: DataFrame) -> DataFrame:
    """Per customer, the associate name seen on most lines (ties: smallest name; lines without one do not count)."""
    lines = staged_items.filter(F.col("customer_id").isNotNull() & F.col("associate_id").isNotNull())
    by_name = lines.filter(F.col("associate_name").isNotNull()).groupBy("customer_id", "associate_name").agg(F.count(F.lit(1)).alias("n"))
    primary = by_name.groupBy("customer_id").agg(
        F.min_by("associate_name", F.struct(-F.col("n"), F.col("associate_name"))).alias("primary_associate")
    )
    associates = (
        lines.select("customer_id", "associate_id").distinct()
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("associate_count"))
    )
    orders = (
        lines.select("customer_id", "order_id").distinct()
        .groupBy("customer_id").agg(F.count(F.lit(1)).alias("associated_orders"))
    )
    return associates.join(primary, "customer_id", "left").join(orders, "customer_id").select(
        "customer_id",
        F.col("associate_count").cast("bigint"),
        "primary_associate",
        F.col("associated_orders").cast("bigint"),
    )


def _active_on(d: Column) -> Column:
    s, c = F.col("signup_date"), F.col("cancel_date")
    return (
        s.isNotNull()
        & (s <= d)
        & (c.isNull() | (c > d))
        & ~(F.col("status").eqNullSafe("Cancelled") & c.isNull())
    )


def customer_club_history(
    staged_customers: DataFrame, staged_memberships: DataFrame, as_of: dt.date
) -> DataFrame:
    """Membership counts, dates, shipments and engagement label per customer."""
    per = staged_memberships.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("memberships"),
        F.count_if(_active_on(F.lit(as_of))).alias("active_memberships"),
        F.min("signup_date").alias("first_signup"),
        F.max("signup_date").alias("last_signup"),
        F.max("cancel_date").alias("last_cancel"),
        F.max("shipments").alias("max_shipments"),
    )
    m = F.coalesce(F.col("memberships"), F.lit(0))
    a = F.coalesce(F.col("active_memberships"), F.lit(0))
    return staged_customers.select("customer_id").join(per, "customer_id", "left").select(
        "customer_id",
        m.cast("bigint").alias("memberships"),
        a.cast("bigint").alias("active_memberships"),
        "first_signup",
        "last_signup",
        "last_cancel",
        F.col("max_shipments").cast("int"),
        F.when(a > 0, "Active Member").when(m > 0, "Former Member").otherwise("Non-Member").alias("club_engagement"),
    )


def _tier(price: Column) -> Column:
    out = F.lit(PRICE_TIERS[0][0])
    for name, low in PRICE_TIERS[1:]:
        out = F.when(price >= low, F.lit(name)).otherwise(out)
    return out


def customer_price_tier(lines: DataFrame) -> DataFrame:
    """Wine spend per price tier; the tier with most spend wins, ties to the dearer."""
    w = wine_lines(lines).withColumn("tier", _tier(F.col("unit_price")))
    spend = F.col("product_subtotal")
    per = w.groupBy("customer_id").agg(
        *[F.sum(F.when(F.col("tier") == name, spend).otherwise(F.lit(0))).alias(name) for name, _ in PRICE_TIERS],
        F.sum(spend).alias("total"),
    )
    # Greatest (spend, rank) picks the largest spend and, among equals, the dearer tier.
    best = F.greatest(*[F.struct(F.col(name).alias("s"), F.lit(i).alias("r"), F.lit(name).alias("t"))
                        for i, (name, _) in enumerate(PRICE_TIERS)])
    return per.select(
        "customer_id",
        *[_ratio(F.col(name), F.col("total"), 4, "decimal(10,4)").alias(f"{name.lower()}_share")
          for name, _ in PRICE_TIERS],
        best["t"].alias("price_tier"),
    )


def _colour(c: Column) -> Column:
    return F.when(c.isin(*KNOWN_COLOURS), c).otherwise(F.lit("Unknown"))


def _top_by_spend(w: DataFrame, attr: Column, name: str) -> DataFrame:
    """Per customer the attribute value with the largest spend (ties: smallest value) and its share."""
    per = w.groupBy("customer_id", attr.alias("a")).agg(F.sum("product_subtotal").alias("s"))
    per = per.filter(F.col("a").isNotNull())
    top = per.groupBy("customer_id").agg(
        F.min_by(F.struct("a", "s"), F.struct(-F.col("s"), F.col("a"))).alias("top"),
        F.sum("s").alias("total"),
    )
    return top.select(
        "customer_id",
        F.col("top.a").alias(f"top_{name}"),
        _ratio(F.col("top.s"), F.col("total"), 4, "decimal(10,4)").alias(f"top_{name}_share"),
    )


def customer_top_preferences(lines: DataFrame) -> DataFrame:
    """Top varietal and top wine colour by wine spend, with their shares."""
    w = wine_lines(lines)
    customers = w.select("customer_id").distinct()
    varietal = _top_by_spend(w, F.col("varietal"), "varietal")
    colour = _top_by_spend(w, _colour(F.col("wine_type")), "color")
    return customers.join(varietal, "customer_id", "left").join(colour, "customer_id", "left")


def customer_favorite_month(lines: DataFrame) -> DataFrame:
    """Calendar month with the largest wine spend over all years (ties: earlier month)."""
    per = wine_lines(lines).groupBy("customer_id", F.month("paid_date").alias("m")).agg(
        F.sum("product_subtotal").alias("s")
    )
    best = per.groupBy("customer_id").agg(
        F.min_by(F.struct("m", "s"), F.struct(-F.col("s"), F.col("m"))).alias("b")
    )
    return best.select(
        "customer_id",
        F.col("b.m").cast("int").alias("favorite_month"),
        F.col("b.s").cast(MONEY).alias("favorite_month_spend"),
    )


def customer_seasonal_affinity(lines: DataFrame) -> DataFrame:
    """Seasonal buying labels from the months and colours of wine bought."""
    w = wine_lines(lines).select(
        "customer_id", F.month("paid_date").alias("m"), F.col("wine_type").alias("c")
    )
    m, c = F.col("m"), F.col("c")
    known = c.isin(*KNOWN_COLOURS)
    flags = [F.bool_or(known & (c == colour) & m.isin(*months)).alias(f"f{i}")
             for i, (_, colour, months) in enumerate(SEASONAL_LABELS)]
    seasons = [F.bool_or(known & m.isin(*months)).alias(f"s{i}") for i, months in enumerate(SEASONS)]
    per = w.groupBy("customer_id").agg(*flags, *seasons)
    labels = [F.when(F.col(f"f{i}"), F.lit(label)) for i, (label, _, _) in enumerate(SEASONAL_LABELS)]
    year_round = F.col("s0") & F.col("s1") & F.col("s2") & F.col("s3")
    labels.append(F.when(year_round, F.lit("Year-Round Buyer")))
    return per.select("customer_id", F.concat_ws(", ", *labels).alias("seasonal_affinity"))


def customer_rfm(metrics: DataFrame) -> DataFrame:
    """Recency, frequency and monetary quintiles over all purchasing customers.

    Quintiles are exact ``ntile(5)`` tiles computed without a global
    single-partition window (see :mod:`cellarbook.functions.ranking`).
    """
    # Each tiling scans its input three times (count, sample, numbering), so
    # the four narrow columns are written once instead of recomputing metrics.
    base = materialize(metrics.select(
        "customer_id",
        F.coalesce(F.col("recency_days"), F.lit(999999)).alias("rec"),
        F.coalesce(F.col("orders_12m"), F.lit(0)).alias("freq"),
        F.coalesce(F.col("revenue_12m"), F.lit(0).cast(MONEY)).alias("mon"),
    ))
    r = exact_ntile(base.select("customer_id", "rec"), "rec", "customer_id", 5, "rq")
    f = exact_ntile(base.select("customer_id", "freq"), "freq", "customer_id", 5, "f_score")
    m = exact_ntile(base.select("customer_id", "mon"), "mon", "customer_id", 5, "m_score")
    return (
        r.join(f, "customer_id").join(m, "customer_id")
        .select(
            "customer_id",
            (6 - F.col("rq")).cast("int").alias("r_score"),
            "f_score",
            "m_score",
            (6 - F.col("rq") + F.col("f_score") + F.col("m_score")).cast("int").alias("rfm_score"),
        )
    )


def _value_tier(v: Column) -> Column:
    return F.when(v >= 3000, "High").when(v >= 1750, "Medium").when(v > 0, "Low").otherwise("None")


def _frequency_tier(n: Column) -> Column:
    return (F.when(n >= 10, "Frequent").when(n >= 5, "Regular").when(n >= 2, "Occasional")
            .when(n == 1, "One-time").otherwise("None"))


def _lifecycle(recency: Column, orders_12m: Column) -> Column:
    return (
        F.when((recency <= 60) & (orders_12m >= 4), "Loyal")
        .when((recency <= 60) & orders_12m.between(2, 3), "Growth")
        .when(recency <= 60, "New")
        .when(recency.between(61, 180), "Warming")
        .when(recency.between(181, 365), "At Risk")
        .otherwise("Inactive")
    )


def customer_lifecycle(staged_customers: DataFrame, metrics: DataFrame) -> DataFrame:
    """Value, frequency and lifecycle stage labels from the source's totals and recency."""
    j = staged_customers.select("customer_id", "lifetime_value", "order_count").join(
        metrics.select("customer_id", "recency_days", "orders_12m"), "customer_id", "left"
    )
    return j.select(
        "customer_id",
        _value_tier(to_currency(F.col("lifetime_value"))).alias("value_tier"),
        _frequency_tier(F.col("order_count")).alias("frequency_tier"),
        _lifecycle(F.col("recency_days"), F.coalesce(F.col("orders_12m"), F.lit(0))).alias("lifecycle_stage"),
    )


def segment_moves(history: DataFrame) -> DataFrame:
    """Month-end snapshots with each customer's stage in the month before.

    A customer missing from the month before has no previous stage. A
    customer has one row per month, so the window's groups stay small.
    """
    before = F.lag(F.struct("snapshot_date", "lifecycle_stage")).over(
        Window.partitionBy("customer_id").orderBy("snapshot_date")
    )
    month_before = F.last_day(F.add_months("snapshot_date", -1))
    previous = F.when(F.col("before.snapshot_date") == month_before, F.col("before.lifecycle_stage"))
    return history.withColumn("before", before).select(
        "snapshot_date", "customer_id", "value_tier", "frequency_tier", "lifecycle_stage", "club_engagement",
        previous.alias("previous_stage"),
        F.coalesce(previous != F.col("lifecycle_stage"), F.lit(False)).alias("stage_changed"),
    )


def customer_profile(current_customers: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """Segmentation base: staged profile plus the source's active-club flag."""
    flag = current_customers.select(
        F.col("id").alias("customer_id"),
        F.col("doc.orderInformation.isActiveClubMember").try_cast("boolean").alias("is_active_club_member"),
    )
    return staged_customers.join(flag, "customer_id", "left")


def customer_segmentation(
    profile: DataFrame,
    geography: DataFrame,
    metrics: DataFrame,
    channel_mix: DataFrame,
    associate: DataFrame,
    club: DataFrame,
    tier: DataFrame,
    preferences: DataFrame,
    favorite_month: DataFrame,
    seasonal: DataFrame,
    rfm: DataFrame,
    lifecycle: DataFrame,
) -> DataFrame:
    """One wide row per customer with a usable postal code.

    RFM scores are ranked over all purchasers before the postal-code filter.
    All parts are keyed by ``customer_id``; the joins are left joins from the
    geography rows.
    """
    base = profile.select(
        "customer_id", "first_name", "last_name", "city", "state_code", "zip_code",
        "email_marketing_status", "has_account", "acquisition_channel", "is_active_club_member",
        to_currency(F.col("lifetime_value")).alias("lifetime_value"), "order_count",
    )
    out = geography.join(base, "customer_id")
    for part in (metrics, channel_mix, associate, club, tier, preferences, favorite_month, seasonal, rfm, lifecycle):
        out = out.join(part, "customer_id", "left")
    membership = F.when(F.col("is_active_club_member"), "Active Member").otherwise("Non-Member")
    return out.withColumns(
        {
            "membership_segment": membership,
            "combined_value_frequency_segment": F.concat_ws(" - ", "value_tier", "frequency_tier"),
            "combined_geographic_membership_segment": F.concat_ws(" - ", F.col("market_type"), membership),
        }
    )


SEGMENT_KEYS = (
    "ruca_category",
    "market_type",
    "value_tier",
    "frequency_tier",
    "membership_segment",
    "combined_value_frequency_segment",
    "combined_geographic_membership_segment",
    "acquisition_channel",
    "state_code",
)


def segment_summary(segmentation: DataFrame) -> DataFrame:
    """Customer counts, value and order totals and rates by nine segment attributes."""
    n = F.col("customer_count")

    def pct(c: str) -> Column:
        return F.round(F.col(c).cast("decimal(20,2)") * 100 / n, 2).cast("decimal(10,2)")

    per = segmentation.groupBy(*SEGMENT_KEYS).agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("lifetime_value").cast(MONEY).alias("total_lifetime_value"),
        F.avg("lifetime_value").alias("avg_lifetime_value"),
        F.sum("order_count").cast("bigint").alias("total_orders"),
        F.avg("order_count").alias("avg_orders_per_customer"),
        F.count_if(F.col("is_active_club_member")).alias("active_club_members"),
        F.count_if(F.col("email_marketing_status") == "subscribed").alias("email_subscribers"),
        F.count_if(F.col("has_account")).alias("account_holders"),
    )
    return per.select(
        *SEGMENT_KEYS,
        "customer_count",
        "total_lifetime_value",
        F.round("avg_lifetime_value", 2).cast(MONEY).alias("avg_lifetime_value"),
        F.round(F.col("total_lifetime_value") / n, 2).cast(MONEY).alias("value_per_customer"),
        "total_orders",
        F.round("avg_orders_per_customer", 2).cast("decimal(18,2)").alias("avg_orders_per_customer"),
        F.round(F.col("total_orders").cast("decimal(20,2)") / n, 2).cast("decimal(18,2)").alias("orders_per_customer"),
        F.col("active_club_members").cast("bigint"),
        pct("active_club_members").alias("club_membership_rate"),
        F.col("email_subscribers").cast("bigint"),
        pct("email_subscribers").alias("email_subscription_rate"),
        F.col("account_holders").cast("bigint"),
        pct("account_holders").alias("account_creation_rate"),
    )
