"""Dimensions and facts of the star schema.

Dimensions hold current state only. Money moves from integer cents to
``decimal(18,2)`` currency here. Lookup joins (case sizes, experience
attribution) are plain equi-joins: Spark broadcasts the lookup when its size is
under ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join
otherwise, so no side is broadcast on faith.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def to_currency(cents: Column) -> Column:
    """Integer cents as ``decimal(18,2)``."""
    return (cents.cast("decimal(20,0)") / F.lit(100)).cast(MONEY)


# --------------------------------------------------------------------------- dimensions


def dim_customer(current_customers: DataFrame, staged_customers: DataFrame) -> DataFrame:
    """Customer dimension with primary email and joined tag titles.

    The primary email (smallest address, exact comparison) and the tag list
    (titles in array order joined by ', ') are read from the customer's own
    nested arrays, so the dimension needs no shuffle beyond the staging one.
    """
    d = F.col("doc")
    emails = F.filter(F.transform(d["emails"], lambda e: e["email"]), lambda x: x.isNotNull())
    titles = F.filter(F.transform(d["tags"], lambda t: t["title"]), lambda x: x.isNotNull())
    extras = current_customers.select(
        F.col("id").alias("customer_id"),
        F.coalesce(F.array_min(emails), F.lit("")).alias("primary_email"),
        F.when(F.size(F.coalesce(titles, F.array())) > 0, F.array_join(titles, ", ")).alias("tags"),
    )
    return staged_customers.join(extras, "customer_id").select(
        "customer_id",
        "first_name",
        "last_name",
        "city",
        "state_code",
        "zip_code",
        "primary_email",
        "tags",
        "order_count",
        to_currency(F.col("lifetime_value")).alias("lifetime_value"),
        "no_charge_guest_type",
        "has_account",
    )


def dim_product_variant(
    variants: DataFrame, products: DataFrame, case_sizes: DataFrame
) -> DataFrame:
    """Variant dimension with case size, unit of measure and case price.

    Case size is the seeded value for the exact SKU, else 12 for 750 ml wine,
    6 for 1500 ml wine, else 1. Unit is ``EA`` for single units, ``CS`` for cases.
    """
    p = products.select(
        "product_id",
        F.col("title").alias("product_title"),
        "product_type",
        "wine_type",
        "varietal",
        "vintage",
    )
    sizes = case_sizes.select("sku", F.col("units_per_case").alias("seed_case_size"))
    joined = variants.join(p, "product_id").join(sizes, "sku", "left")
    wine = F.col("product_type") == "Wine"
    case_size = F.coalesce(
        F.col("seed_case_size"),
        F.when(wine & (F.col("volume_ml") == 750), F.lit(12))
        .when(wine & (F.col("volume_ml") == 1500), F.lit(6))
        .otherwise(F.lit(1)),
    ).cast("int")
    price = to_currency(F.col("price"))
    return joined.select(
        "variant_id",
        "product_id",
        "sku",
        "product_title",
        "product_type",
        "wine_type",
        "varietal",
        "vintage",
        "volume_ml",
        price.alias("price"),
        to_currency(F.col("cost_of_good")).alias("cost_of_good"),
        case_size.alias("case_size"),
        F.when(case_size == 1, F.lit("EA")).otherwise(F.lit("CS")).alias("unit"),
        (case_size * price).cast(MONEY).alias("extrapolated_price"),
    )


def dim_experience(
    staged_reservations: DataFrame,
    attribution: DataFrame,
    previous: DataFrame | None = None,
) -> DataFrame:
    """Bookable experiences with their revenue attribution.

    Names are compared exactly. The attribution comes from the hand-kept
    lookup, else from a previous build of this dimension when one is given.
    """
    names = (
        staged_reservations.select("experience_name")
        .filter(F.col("experience_name").isNotNull())
        .distinct()
    )
    manual = attribution.select(
        F.col("experience").alias("experience_name"), F.col("attribution").alias("manual")
    )
    out = names.join(manual, "experience_name", "left")
    if previous is not None:
        prev = previous.select("experience_name", F.col("attribution").alias("prev"))
        out = out.join(prev, "experience_name", "left")
        attr = F.coalesce(F.col("manual"), F.col("prev"))
    else:
        attr = F.col("manual")
    return out.select(
        "experience_name",
        attr.alias("attribution"),
        attr.isNotNull().alias("is_attributed"),
    )


def dim_club_membership(staged_memberships: DataFrame) -> DataFrame:
    """Membership dimension: the staged memberships as they are."""
    return staged_memberships


# --------------------------------------------------------------------------- facts


def fct_order(staged_orders: DataFrame) -> DataFrame:
    """Order fact keyed by local paid date; amounts in currency, no status filter."""
    return staged_orders.select(
        "order_id",
        "order_number",
        "customer_id",
        F.to_date("paid_at").alias("order_date_key"),
        "channel",
        "delivery_method",
        "external_order_vendor",
        "payment_status",
        "fulfillment_status",
        to_currency(F.col("subtotal")).alias("subtotal"),
        to_currency(F.col("ship_total")).alias("shipping"),
        to_currency(F.col("tax_total")).alias("tax"),
        to_currency(F.col("tip_total")).alias("tip"),
        to_currency(F.col("total")).alias("order_total"),
        to_currency(F.col("total_after_tip")).alias("total_after_tip"),
    )


def variant_by_sku(variant_dim: DataFrame) -> DataFrame:
    """One dimension row per SKU: the smallest variant id, then product id, among those sharing it."""
    keep = F.struct("case_size", "unit", "varietal", "wine_type", "extrapolated_price")
    return (
        variant_dim.filter(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.min_by(keep, F.struct(F.col("variant_id").isNull(), "variant_id", "product_id")).alias("v"))
        .select("sku", "v.*")
    )


def one_line_per_item(lines: DataFrame) -> DataFrame:
    """Keep one line of each item id: that of the order updated last.

    An order without an update time counts as updated last; further ties go to
    the greatest order id, then quantity and price. Lines without an item id
    count as one item. The choice is a keyed ``max_by``, which combines map-side.
    """
    updated = F.col("order_updated_at")
    rank = F.struct(updated.isNull(), updated, "order_id", "quantity", "price")
    rest = [c for c in lines.columns if c != "order_item_id"]
    return (
        lines.groupBy("order_item_id")
        .agg(F.max_by(F.struct(*rest), rank).alias("line"))
        .select("order_item_id", "line.*")
    )


def order_lines(item_rows: DataFrame, variant_dim: DataFrame) -> DataFrame:
    """One line per item with currency amounts, local dates and case data by SKU.

    The variant dimension is first reduced to one row per SKU, so the lookup
    never multiplies lines. Besides the order-line fact's columns this keeps
    the line's item type, product, channel and delivery method, which the
    customer and finance jobs read.
    """
    header = [
        "order_item_id",
        "order_id",
        "customer_id",
        "sku",
        "quantity",
        "item_type",
        "product_id",
        "product_title",
        "channel",
        "delivery_method",
        "external_order_vendor",
        "event_fee_or_wine",
        "paid_at",
        "fulfilled_at",
        "refund_order_id",
        "linked_order_id",
        "state_code",
        "fulfillment_status",
    ]
    items = one_line_per_item(item_rows.select(*header, "price", "order_updated_at")).select(
        *header,
        to_currency(F.col("price")).alias("unit_price"),
        ((F.col("price") * F.col("quantity")).cast("decimal(20,0)") / F.lit(100))
        .cast(MONEY)
        .alias("product_subtotal"),
        F.to_date("paid_at").alias("paid_date"),
        F.to_date("fulfilled_at").alias("fulfilled_date"),
    )
    return items.join(variant_by_sku(variant_dim), "sku", "left")


ORDER_ITEM_FACT_COLUMNS = [
    "order_item_id",
    "order_id",
    "customer_id",
    "sku",
    "quantity",
    "unit_price",
    "product_subtotal",
    "paid_date",
    "fulfilled_date",
    "case_size",
    "unit",
    "varietal",
    "wine_type",
]


def fct_order_item(lines: DataFrame) -> DataFrame:
    """Order-line fact: the keyed columns of :func:`order_lines`."""
    return lines.select(*ORDER_ITEM_FACT_COLUMNS)


def fct_partial_fulfillment(order_fact: DataFrame) -> DataFrame:
    """Partially fulfilled orders with empty shipment-tracking columns."""
    return order_fact.filter(F.col("fulfillment_status") == "Partially Fulfilled").select(
        "order_id",
        "customer_id",
        "order_date_key",
        "channel",
        "subtotal",
        "order_total",
        F.lit(None).cast("string").alias("tracking"),
        F.lit(None).cast("string").alias("carrier"),
        F.lit(None).cast("date").alias("ship_date"),
    )


def fct_customer_product(staged_purchases: DataFrame) -> DataFrame:
    """Purchase history held in customer documents, with unit price and date."""
    return staged_purchases.select(
        "customer_id",
        "item_position",
        "product_id",
        "sku",
        "quantity",
        to_currency(F.col("price")).alias("unit_price"),
        F.to_date("purchase_at").alias("purchase_date_key"),
    )


def fct_membership_hold(staged_holds: DataFrame) -> DataFrame:
    """Membership holds with date keys and a duration that is NULL while open."""
    return staged_holds.select(
        "hold_id",
        "membership_id",
        F.to_date("start_at").alias("start_date_key"),
        F.to_date("end_at").alias("end_date_key"),
        (F.col("end_at") - F.col("start_at")).alias("hold_duration"),
        F.col("end_at").isNull().alias("is_open"),
        "hold_reason",
    )


def fct_reservation(staged_reservations: DataFrame, experience_dim: DataFrame) -> DataFrame:
    """Visits that were not cancelled, with diner identity and net revenue.

    ``final_total`` is the net amount paid less the platform and processor fee
    of the first payment; with no payment the fees are 0, and a first payment
    missing a fee key leaves the total NULL.
    """
    kept = staged_reservations.filter(
        F.col("party_state").isNotNull() & (F.col("party_state") != "CANCELLED")
    )
    no_payment = F.coalesce(F.col("n_payment"), F.lit(0)) == 0
    net = F.when(no_payment, F.col("net_amount_paid")).otherwise(
        F.col("net_amount_paid")
        - F.col("first_payment_platform_fee")
        - F.col("first_payment_processor_fee")
    )
    attr = experience_dim.select("experience_name", "attribution")
    return kept.join(attr, "experience_name", "left").select(
        "reservation_id",
        F.to_date("reservation_datetime").alias("visit_date"),
        "reservation_datetime",
        "party_size",
        "experience_name",
        "attribution",
        F.col("diner_id").alias("patron_id"),
        F.col("diner_email").alias("email"),
        F.col("diner_first_name").alias("first_name"),
        F.col("diner_last_name").alias("last_name"),
        to_currency(net).alias("final_total"),
    )
