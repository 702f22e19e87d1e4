"""Staging: typed projections and child collections of the current documents.

Each function takes the output of :mod:`cellarbook.operators.current` and
returns one typed row per record (or per element of a nested array). Local
times are UTC instants converted to the business time zone's wall clock.
Children are unnested with ``explode`` (not ``explode_outer``), so a parent
with an empty or missing array contributes no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.config import DEFAULT_SETTINGS
from cellarbook.functions import documents as D
from cellarbook.functions.time import (
    epoch_ms_to_instant,
    local_wall_clock,
    naive_wall_clock,
    utc_instant,
)
from cellarbook.operators.current import current_commerce, current_export

TZ = DEFAULT_SETTINGS.business_tz


def _int(c: Column) -> Column:
    return c.try_cast("int")


def _bool(c: Column) -> Column:
    return c.try_cast("boolean")


def _len(arr: Column) -> Column:
    """Array length, NULL for a missing array whatever the session's settings."""
    return F.when(arr.isNotNull(), F.size(arr))


# --------------------------------------------------------------------------- current


def current_orders(order_feed: DataFrame) -> DataFrame:
    return current_commerce(order_feed, D.ORDER)


def current_order_headers(order_feed: DataFrame) -> DataFrame:
    """Current orders without their items and promotions."""
    return current_commerce(order_feed, D.ORDER_HEADER)


def current_customers(customer_feed: DataFrame) -> DataFrame:
    return current_commerce(customer_feed, D.CUSTOMER)


def current_products(product_feed: DataFrame) -> DataFrame:
    return current_commerce(product_feed, D.PRODUCT)


def current_memberships(membership_feed: DataFrame) -> DataFrame:
    return current_commerce(membership_feed, D.MEMBERSHIP)


def current_guests(guest_feed: DataFrame) -> DataFrame:
    return current_export(guest_feed, D.GUEST)


def current_reservations(reservation_feed: DataFrame) -> DataFrame:
    return current_export(reservation_feed, D.RESERVATION)


# --------------------------------------------------------------------------- orders


def stage_orders(orders: DataFrame, tz: str = TZ) -> DataFrame:
    """One typed row per current order, with local times and cent totals."""
    d = F.col("doc")
    refund = F.get(F.filter(d["linkedOrders"], lambda x: x["purchaseType"] == F.lit("Refund")), 0)
    ship_to = F.from_json(d["shipTo"], D.ADDRESS)
    meta = d["metaData"]
    return orders.select(
        F.col("id").alias("order_id"),
        d["orderNumber"].try_cast("bigint").alias("order_number"),
        d["customerId"].alias("customer_id"),
        local_wall_clock(d["orderSubmittedDate"], tz).alias("submitted_at"),
        local_wall_clock(d["orderPaidDate"], tz).alias("paid_at"),
        local_wall_clock(d["orderFulfilledDate"], tz).alias("fulfilled_at"),
        local_wall_clock(d["createdAt"], tz).alias("created_at"),
        local_wall_clock(d["updatedAt"], tz).alias("updated_at"),
        d["channel"].alias("channel"),
        d["orderDeliveryMethod"].alias("delivery_method"),
        d["externalOrderVendor"].alias("external_order_vendor"),
        d["paymentStatus"].alias("payment_status"),
        d["fulfillmentStatus"].alias("fulfillment_status"),
        D.cents_or_zero(d["subTotal"]).alias("subtotal"),
        D.cents_or_zero(d["shipTotal"]).alias("ship_total"),
        D.cents_or_zero(d["taxTotal"]).alias("tax_total"),
        D.cents_or_zero(d["tipTotal"]).alias("tip_total"),
        D.cents_or_zero(d["total"]).alias("total"),
        D.cents_or_zero(d["totalAfterTip"]).alias("total_after_tip"),
        ship_to["stateCode"].alias("ship_to_state"),
        F.get(d["fulfillments"], 0)["id"].alias("first_fulfillment_id"),
        refund["orderId"].alias("refund_order_id"),
        d["salesAssociate"]["accountId"].alias("associate_id"),
        d["salesAssociate"]["name"].alias("associate_name"),
        meta["tasting-lounge"].alias("tasting_lounge"),
        meta["event-fee-or-wine"].alias("event_fee_or_wine"),
        meta["event-specific-sale"].alias("event_specific_sale"),
        meta["event-revenue-relization-date"].alias("realization_date"),
        F.col("load_ts"),
    )


def order_item_rows(orders: DataFrame, tz: str = TZ) -> DataFrame:
    """Line items of the current orders with every order header field jobs read.

    Read straight from the nested array of each order document, so lines and
    their header need no join. :func:`stage_order_items` selects the staged
    columns; the accounting export also reads the refund links and the
    ship-to state.
    """
    d = F.col("doc")
    refund = F.get(F.filter(d["linkedOrders"], lambda x: x["purchaseType"] == F.lit("Refund")), 0)
    ship_to = F.from_json(d["shipTo"], D.ADDRESS)
    header = orders.select(
        F.col("id").alias("order_id"),
        d["customerId"].alias("customer_id"),
        d["channel"].alias("channel"),
        d["orderDeliveryMethod"].alias("delivery_method"),
        local_wall_clock(d["orderPaidDate"], tz).alias("paid_at"),
        local_wall_clock(d["orderFulfilledDate"], tz).alias("fulfilled_at"),
        d["externalOrderVendor"].alias("external_order_vendor"),
        d["metaData"]["event-fee-or-wine"].alias("event_fee_or_wine"),
        d["salesAssociate"]["accountId"].alias("associate_id"),
        d["salesAssociate"]["name"].alias("associate_name"),
        d["refundOrderId"].alias("refund_order_id"),
        refund["orderId"].alias("linked_order_id"),
        ship_to["stateCode"].alias("state_code"),
        d["fulfillmentStatus"].alias("fulfillment_status"),
        utc_instant(d["updatedAt"]).alias("order_updated_at"),
        F.explode(d["items"]).alias("it"),
    )
    it = F.col("it")
    return header.select(
        it["id"].alias("order_item_id"),
        "*",
        it["productId"].alias("product_id"),
        it["productVariantId"].alias("variant_id"),
        it["sku"].alias("sku"),
        it["type"].alias("item_type"),
        it["productTitle"].alias("product_title"),
        F.coalesce(_int(it["quantity"]), F.lit(0)).alias("quantity"),
        D.cents_or_zero(it["price"]).alias("price"),
        D.cents_or_zero(it["originalPrice"]).alias("original_price"),
        D.cents_or_zero(it["costOfGood"]).alias("cost_of_good"),
        D.cents_or_zero(it["tax"]).alias("tax"),
    ).drop("it")


STAGED_ITEM_COLUMNS = [
    "order_item_id",
    "order_id",
    "customer_id",
    "channel",
    "delivery_method",
    "paid_at",
    "fulfilled_at",
    "external_order_vendor",
    "event_fee_or_wine",
    "associate_id",
    "associate_name",
    "product_id",
    "variant_id",
    "sku",
    "item_type",
    "product_title",
    "quantity",
    "price",
    "original_price",
    "cost_of_good",
    "tax",
]


def stage_order_items(orders: DataFrame, tz: str = TZ) -> DataFrame:
    """One row per line item of the current orders, with order header fields."""
    return order_item_rows(orders, tz).select(*STAGED_ITEM_COLUMNS)


def _present_object(raw: Column) -> Column:
    """A JSON object field that is present, not null and not ``{}``."""
    return raw.isNotNull() & ~raw.rlike(r"^\s*\{\s*\}\s*$")


def stage_order_addresses(orders: DataFrame) -> DataFrame:
    """Bill-to and ship-to addresses of the current orders, stacked.

    A missing field, JSON ``null`` and ``{}`` give no row; an object whose
    fields are all null still does.
    """
    d = F.col("doc")
    stacked = orders.select(
        F.col("id").alias("order_id"),
        F.explode(
            F.array(
                F.struct(F.lit("bill_to").alias("t"), d["billTo"].alias("raw")),
                F.struct(F.lit("ship_to").alias("t"), d["shipTo"].alias("raw")),
            )
        ).alias("a"),
    ).filter(_present_object(F.col("a.raw")))
    addr = F.from_json(F.col("a.raw"), D.ADDRESS)
    return stacked.select(
        "order_id",
        F.col("a.t").alias("address_type"),
        addr["firstName"].alias("first_name"),
        addr["lastName"].alias("last_name"),
        addr["company"].alias("company"),
        addr["address"].alias("address1"),
        addr["address2"].alias("address2"),
        addr["city"].alias("city"),
        addr["stateCode"].alias("state_code"),
        addr["zipCode"].alias("zip_code"),
        addr["countryCode"].alias("country_code"),
    )


def stage_order_promotions(orders: DataFrame) -> DataFrame:
    """One row per promotion applied to a current order."""
    p = F.col("p")
    return orders.select(F.col("id").alias("order_id"), F.explode("doc.promotions").alias("p")).select(
        "order_id",
        p["id"].alias("promotion_line_id"),
        p["promotionId"].alias("promotion_id"),
        p["title"].alias("title"),
        D.cents_or_zero(p["productValue"]).alias("product_value"),
        D.cents_or_zero(p["shippingValue"]).alias("shipping_value"),
        D.cents_or_zero(p["totalValue"]).alias("total_value"),
    )


# --------------------------------------------------------------------------- customers


def stage_customers(customers: DataFrame, tz: str = TZ) -> DataFrame:
    """One typed row per current customer."""
    d = F.col("doc")
    info = d["orderInformation"]
    return customers.select(
        F.col("id").alias("customer_id"),
        d["honorific"].alias("honorific"),
        d["firstName"].alias("first_name"),
        d["lastName"].alias("last_name"),
        d["birthDate"].try_cast("date").alias("birth_date"),
        d["city"].alias("city"),
        d["stateCode"].alias("state_code"),
        d["zipCode"].alias("zip_code"),
        d["emailMarketingStatus"].alias("email_marketing_status"),
        _bool(d["hasAccount"]).alias("has_account"),
        local_wall_clock(d["createdAt"], tz).alias("created_at"),
        local_wall_clock(d["updatedAt"], tz).alias("updated_at"),
        _int(info["orderCount"]).alias("order_count"),
        D.cents(info["lifetimeValue"]).alias("lifetime_value"),
        D.cents(info["grossProfit"]).alias("gross_profit"),
        info["acquisitionChannel"].alias("acquisition_channel"),
        d["metaData"]["no-charge-guest-type"].alias("no_charge_guest_type"),
        F.col("load_ts"),
    )


def _unnest_positions(customers: DataFrame, field: str) -> DataFrame:
    return customers.select(
        F.col("id").alias("customer_id"), F.posexplode(F.col("doc")[field]).alias("pos", "e")
    )


def stage_customer_emails(customers: DataFrame) -> DataFrame:
    e = F.col("e")
    return customers.select(F.col("id").alias("customer_id"), F.explode("doc.emails").alias("e")).select(
        "customer_id",
        e["id"].alias("email_id"),
        e["email"].alias("email"),
        e["status"].alias("status"),
    )


def stage_customer_phones(customers: DataFrame) -> DataFrame:
    e = F.col("e")
    return customers.select(F.col("id").alias("customer_id"), F.explode("doc.phones").alias("e")).select(
        "customer_id", e["id"].alias("phone_id"), e["phone"].alias("phone")
    )


def _stage_labels(customers: DataFrame, field: str, prefix: str) -> DataFrame:
    e = F.col("e")
    return _unnest_positions(customers, field).select(
        "customer_id",
        F.col("pos").alias(f"{prefix}_position"),
        e["id"].alias(f"{prefix}_id"),
        e["title"].alias("title"),
        e["objectType"].alias("object_type"),
        e["type"].alias(f"{prefix}_type"),
        utc_instant(e["createdAt"]).alias("created_at"),
        utc_instant(e["updatedAt"]).alias("updated_at"),
    )


def stage_customer_tags(customers: DataFrame) -> DataFrame:
    """Tags of current customers with their 0-based position; instants stay UTC."""
    return _stage_labels(customers, "tags", "tag")


def stage_customer_groups(customers: DataFrame) -> DataFrame:
    return _stage_labels(customers, "groups", "group")


def stage_customer_clubs(customers: DataFrame) -> DataFrame:
    e = F.col("e")
    return _unnest_positions(customers, "clubs").select(
        "customer_id",
        F.col("pos").alias("club_position"),
        e["clubMembershipId"].alias("club_membership_id"),
        e["clubId"].alias("club_id"),
        e["clubTitle"].alias("club_title"),
        utc_instant(e["signupDate"]).alias("signup_at"),
        utc_instant(e["cancelDate"]).alias("cancel_at"),
    )


def stage_customer_products(customers: DataFrame) -> DataFrame:
    """Purchase history held in customer documents; NULL product ids are kept."""
    e = F.col("e")
    p = e["product"]
    return _unnest_positions(customers, "products").select(
        "customer_id",
        F.col("pos").alias("item_position"),
        utc_instant(e["purchaseDate"]).alias("purchase_at"),
        p["productId"].alias("product_id"),
        p["sku"].alias("sku"),
        p["title"].alias("title"),
        D.cents(p["price"]).alias("price"),
        _int(p["quantity"]).alias("quantity"),
    )


# --------------------------------------------------------------------------- products


def stage_products(products: DataFrame, tz: str = TZ) -> DataFrame:
    d = F.col("doc")
    w = d["wine"]
    return products.select(
        F.col("id").alias("product_id"),
        d["title"].alias("title"),
        d["type"].alias("product_type"),
        d["slug"].alias("slug"),
        d["webStatus"].alias("web_status"),
        d["adminStatus"].alias("admin_status"),
        d["department"]["title"].alias("department_title"),
        w["type"].alias("wine_type"),
        w["varietal"].alias("varietal"),
        _int(w["vintage"]).alias("vintage"),
        w["alcoholPercentage"].try_cast("decimal(5,2)").alias("alcohol_pct"),
        local_wall_clock(d["createdAt"], tz).alias("created_at"),
        local_wall_clock(d["updatedAt"], tz).alias("updated_at"),
        F.col("load_ts"),
    )


def stage_product_variants(products: DataFrame, tz: str = TZ) -> DataFrame:
    """Variants of current products; cent amounts keep NULL (no zero default)."""
    d = F.col("doc")
    v = F.col("v")
    return products.select(
        F.col("id").alias("product_id"),
        local_wall_clock(d["createdAt"], tz).alias("product_created_at"),
        local_wall_clock(d["updatedAt"], tz).alias("product_updated_at"),
        F.explode(d["variants"]).alias("v"),
    ).select(
        v["id"].alias("variant_id"),
        "product_id",
        v["title"].alias("title"),
        v["sku"].alias("sku"),
        _int(v["volumeInML"]).alias("volume_ml"),
        D.cents(v["price"]).alias("price"),
        D.cents(v["costOfGood"]).alias("cost_of_good"),
        D.cents(v["comparePrice"]).alias("compare_price"),
        D.cents(v["bottleDeposit"]).alias("bottle_deposit"),
        "product_created_at",
        "product_updated_at",
    )


# --------------------------------------------------------------------------- memberships


def stage_memberships(memberships: DataFrame, tz: str = TZ) -> DataFrame:
    """Current club memberships with local signup and cancel dates."""
    d = F.col("doc")
    return memberships.select(
        F.col("id").alias("membership_id"),
        d["customerId"].alias("customer_id"),
        d["status"].alias("status"),
        d["clubId"].alias("club_id"),
        d["clubType"].alias("club_type"),
        d["orderDeliveryMethod"].alias("delivery_method"),
        F.to_date(local_wall_clock(d["signupDate"], tz)).alias("signup_date"),
        F.to_date(local_wall_clock(d["cancelDate"], tz)).alias("cancel_date"),
        d["salesAssociate"]["accountId"].alias("associate_id"),
        d["salesAssociate"]["name"].alias("associate_name"),
        F.coalesce(_int(d["currentNumberOfShipments"]), F.lit(0)).alias("shipments"),
        d["cancellationReason"].alias("cancellation_reason"),
        d["cancellationComments"].alias("cancellation_comments"),
        d["acquisitionChannel"].alias("acquisition_channel"),
        utc_instant(d["lastProcessedDate"]).alias("last_processed_at"),
        F.col("load_ts"),
    )


def stage_membership_holds(memberships: DataFrame) -> DataFrame:
    """Holds of current memberships; instants stay UTC, open holds have no end."""
    h = F.col("h")
    return memberships.select(
        F.col("id").alias("membership_id"), F.explode("doc.onHolds").alias("h")
    ).select(
        "membership_id",
        h["id"].alias("hold_id"),
        utc_instant(h["startDate"]).alias("start_at"),
        utc_instant(h["endDate"]).alias("end_at"),
        h["holdReason"].alias("hold_reason"),
        h["holdComments"].alias("hold_comments"),
    )


# --------------------------------------------------------------------------- reservation system


def stage_guests(guests: DataFrame) -> DataFrame:
    """Current guest profiles: patron fields, first phone, array sizes, epoch times."""
    d = F.col("doc")
    p = d["patron"]
    return guests.select(
        F.col("id").try_cast("bigint").alias("guest_id"),
        _int(d["businessGroupId"]).alias("business_group_id"),
        p["email"].alias("email"),
        p["firstName"].alias("first_name"),
        p["lastName"].alias("last_name"),
        d["optInSource"].alias("opt_in_source"),
        _bool(d["isArchived"]).alias("is_archived"),
        F.get(d["phone"], 0)["phone"].alias("first_phone"),
        _int(F.get(d["day"], 0)["month"]).alias("birthday_month"),
        *[
            _len(d[field]).alias(name)
            for name, field in [
                ("n_phone", "phone"),
                ("n_day", "day"),
                ("n_link", "link"),
                ("n_dietary", "patronProfileDietaryRestriction"),
                ("n_hospitality", "patronProfileHospitalityPreference"),
                ("n_attribute", "attribute"),
                ("n_business_profile", "businessGuestProfile"),
                ("n_tag", "tag"),
            ]
        ],
        epoch_ms_to_instant(d["createdAtTimestamp"]).alias("created_at"),
        epoch_ms_to_instant(d["updatedAtTimestamp"]).alias("updated_at"),
    )


def stage_reservations(reservations: DataFrame) -> DataFrame:
    """Current reservations; ``dateTime`` is local wall-clock text, offsets ignored."""
    d = F.col("doc")
    x = d["experience"]
    diner = d["dinerPatron"]
    pay = F.get(d["payment"], 0)
    kv = F.get(d["keyValue"], 0)
    return reservations.select(
        F.col("id").try_cast("bigint").alias("reservation_id"),
        naive_wall_clock(d["dateTime"]).alias("reservation_datetime"),
        _int(d["partySize"]).alias("party_size"),
        d["partyState"].alias("party_state"),
        _int(x["id"]).alias("experience_id"),
        x["name"].alias("experience_name"),
        D.cents(x["amountCents"]).alias("experience_amount"),
        D.cents(d["subtotalCents"]).alias("subtotal"),
        D.cents(d["taxCents"]).alias("tax"),
        D.cents(d["totalPriceCents"]).alias("total_price"),
        D.cents(d["netAmountPaidCents"]).alias("net_amount_paid"),
        diner["id"].try_cast("bigint").alias("diner_id"),
        diner["email"].alias("diner_email"),
        diner["firstName"].alias("diner_first_name"),
        diner["lastName"].alias("diner_last_name"),
        _len(d["payment"]).alias("n_payment"),
        _len(d["keyValue"]).alias("n_key_value"),
        _len(d["note"]).alias("n_note"),
        D.cents(pay["tockFeeCents"]).alias("first_payment_platform_fee"),
        D.cents(pay["processorFeeCents"]).alias("first_payment_processor_fee"),
        kv["attribute"].alias("first_key"),
        kv["attributeValue"].alias("first_value"),
        epoch_ms_to_instant(d["createdTimestamp"]).alias("created_at"),
    )
