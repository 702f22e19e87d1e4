"""Runnable jobs: each takes a Spark session and a warehouse folder.

A warehouse folder holds the landed feeds and lookups as ``<name>.parquet``.
Every job reads what it needs from there, builds its result with the
operators of :mod:`cellarbook.operators` and returns a DataFrame; nothing runs
until the caller acts on it, except for jobs that persist tables, which
write them under the shared folder named by ``spark.checkpoint.dir``.

Report jobs use :data:`cellarbook.config.DEFAULT_AS_OF` as their reporting
date; call the operators directly to report on another day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.config import DEFAULT_AS_OF
from cellarbook.functions.documents import ORDER_TOTALS
from cellarbook.functions.text import valid_id
from cellarbook.operators import customers as C
from cellarbook.operators import finance, incremental, kpi, quality, revenue, staff, staging, star
from cellarbook.operators.current import current_commerce
from cellarbook.plans import hourly
from cellarbook.plans.warehouse import Warehouse
from cellarbook.session import new_table_path
from cellarbook.sources import landing
from cellarbook.sources.buckets import BucketedTable
from cellarbook.sources.store import VersionedTable
from cellarbook.sources.tables import COMMERCE_FEEDS, ENTITY_OF_FEED, FEEDS, spread_rows

AS_OF = DEFAULT_AS_OF


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(spark, folder)


# --------------------------------------------------------------------------- staging

def stage_orders(spark, folder):
    """Current orders typed into one row each."""
    w = _wh(spark, folder)
    return w.orders


def stage_order_items(spark, folder):
    return _wh(spark, folder).order_items


def stage_order_addresses(spark, folder):
    return staging.stage_order_addresses(_wh(spark, folder).current_orders)


def stage_order_promotions(spark, folder):
    return staging.stage_order_promotions(_wh(spark, folder).current_orders)


def stage_customers(spark, folder):
    return _wh(spark, folder).customers


def stage_customer_emails(spark, folder):
    return staging.stage_customer_emails(_wh(spark, folder).current_customers)


def stage_customer_phones(spark, folder):
    return staging.stage_customer_phones(_wh(spark, folder).current_customers)


def stage_customer_tags(spark, folder):
    return staging.stage_customer_tags(_wh(spark, folder).current_customers)


def stage_customer_groups(spark, folder):
    return staging.stage_customer_groups(_wh(spark, folder).current_customers)


def stage_customer_clubs(spark, folder):
    return staging.stage_customer_clubs(_wh(spark, folder).current_customers)


def stage_customer_products(spark, folder):
    return staging.stage_customer_products(_wh(spark, folder).current_customers)


def stage_products(spark, folder):
    return _wh(spark, folder).products


def stage_product_variants(spark, folder):
    return _wh(spark, folder).variants


def stage_memberships(spark, folder):
    return _wh(spark, folder).memberships


def stage_membership_holds(spark, folder):
    return _wh(spark, folder).staged_holds


def stage_guests(spark, folder):
    return staging.stage_guests(_wh(spark, folder).current_guests)


def stage_reservations(spark, folder):
    return _wh(spark, folder).reservations


# --------------------------------------------------------------------------- star schema

def dim_customer(spark, folder):
    return _wh(spark, folder).dim_customer


def dim_product_variant(spark, folder):
    return _wh(spark, folder).dim_product_variant


def dim_experience(spark, folder):
    return _wh(spark, folder).dim_experience


def fct_order(spark, folder):
    return _wh(spark, folder).fct_order


def fct_order_item(spark, folder):
    return _wh(spark, folder).fct_order_item


def fct_partial_fulfillment(spark, folder):
    return star.fct_partial_fulfillment(_wh(spark, folder).fct_order)


def fct_customer_product(spark, folder):
    w = _wh(spark, folder)
    return star.fct_customer_product(staging.stage_customer_products(w.current_customers))


def fct_membership_hold(spark, folder):
    return star.fct_membership_hold(_wh(spark, folder).staged_holds)


def fct_reservation(spark, folder):
    return _wh(spark, folder).fct_reservation


# --------------------------------------------------------------------------- daily series

def attribute_revenue(spark, folder):
    w = _wh(spark, folder)
    return revenue.attribute_revenue(w.order_revenue, w.fct_reservation)


def daily_revenue(spark, folder):
    return _wh(spark, folder).daily_revenue(AS_OF)


def daily_revenue_chart(spark, folder):
    w = _wh(spark, folder)
    return revenue.daily_revenue_chart(spark, w.order_revenue, w.fct_reservation, AS_OF, w.settings)


def daily_sales(spark, folder):
    w = _wh(spark, folder)
    orders = current_commerce(spread_rows(w.table("order_feed")), ORDER_TOTALS)
    return revenue.daily_sales(revenue.order_totals(orders, w.tz))


def daily_visitors(spark, folder):
    return revenue.daily_visitors(spark, _wh(spark, folder).fct_reservation, AS_OF)


def active_members_daily(spark, folder):
    w = _wh(spark, folder)
    return revenue.active_members_daily(spark, w.memberships, w.settings.history_floor, AS_OF)


def membership_flow_daily(spark, folder):
    return _wh(spark, folder).membership_flow


# --------------------------------------------------------------------------- KPIs

def _kpi_facts(w: Warehouse) -> DataFrame:
    return kpi.kpi_daily(w.daily_revenue(AS_OF), w.table("kpi_definitions"))


def kpi_daily(spark, folder):
    return _kpi_facts(_wh(spark, folder))


def kpi_dashboard(spark, folder):
    w = _wh(spark, folder)
    return kpi.kpi_dashboard(_kpi_facts(w), AS_OF, w.settings)


def kpi_payload(spark, folder):
    w = _wh(spark, folder)
    return kpi.kpi_payload(kpi.kpi_dashboard(_kpi_facts(w), AS_OF, w.settings))


def kpi_snapshot_backfill(spark, folder):
    """Keep a dashboard history: an earlier run's snapshots, then today's run replacing its dates."""
    w = _wh(spark, folder)
    facts = _kpi_facts(w)
    history = VersionedTable(spark, new_table_path(spark, "kpi_dashboard_history"))
    earlier = AS_OF - dt.timedelta(days=1)
    history.commit(kpi.kpi_dashboard(facts, earlier, w.settings), partition_by=["as_of_date"])
    fresh = kpi.kpi_dashboard(facts, AS_OF, w.settings)
    history.commit(kpi.snapshot_backfill(history.read(), fresh), partition_by=["as_of_date"])
    return history.read()


def kpi_lookup(spark, folder):
    w = _wh(spark, folder)
    dash = kpi.kpi_snapshots(_kpi_facts(w), AS_OF - dt.timedelta(days=29), AS_OF, w.settings)
    return kpi.kpi_lookup(dash, kpi.kpi_payload(dash), w.table("kpi_definitions"), AS_OF)


def bottles_sold_kpis(spark, folder):
    w = _wh(spark, folder)
    return kpi.bottles_sold_kpis(w.order_lines, w.products, AS_OF, w.settings)


def wine_revenue_kpis(spark, folder):
    return kpi.wine_revenue_kpis(_wh(spark, folder).fct_order, AS_OF)


def tasting_fee_kpis(spark, folder):
    return kpi.tasting_fee_kpis(_wh(spark, folder).fct_order, AS_OF)


def revenue_fy_kpis(spark, folder):
    w = _wh(spark, folder)
    return kpi.revenue_fy_kpis(w.order_revenue, w.fct_reservation, AS_OF, w.settings)


def revenue_monthly_kpis(spark, folder):
    w = _wh(spark, folder)
    return kpi.revenue_monthly_kpis(w.order_revenue, w.fct_reservation, AS_OF, w.settings)


def revenue_quarterly_kpis(spark, folder):
    w = _wh(spark, folder)
    return kpi.revenue_quarterly_kpis(w.order_revenue, w.fct_reservation, AS_OF, w.settings)


def club_signup_kpis(spark, folder):
    w = _wh(spark, folder)
    return kpi.club_signup_kpis(w.membership_flow, AS_OF, w.settings)


# --------------------------------------------------------------------------- customers

def customer_ltv(spark, folder):
    w = _wh(spark, folder)
    return C.customer_ltv(w.customers, w.fct_order)


def customer_geography(spark, folder):
    w = _wh(spark, folder)
    return C.customer_geography(w.customers, w.table("zip_ruca"))


def customer_purchase_metrics(spark, folder):
    return _wh(spark, folder).purchase_metrics(AS_OF)


def customer_channel_mix(spark, folder):
    return C.customer_channel_mix(_wh(spark, folder).fct_order)


def customer_primary_associate(spark, folder):
    return C.customer_primary_associate(_wh(spark, folder).order_items)


def customer_club_history(spark, folder):
    w = _wh(spark, folder)
    return C.customer_club_history(w.customers, w.memberships, AS_OF)


def customer_price_tier(spark, folder):
    return C.customer_price_tier(_wh(spark, folder).order_lines)


def customer_top_preferences(spark, folder):
    return C.customer_top_preferences(_wh(spark, folder).order_lines)


def customer_favorite_month(spark, folder):
    return C.customer_favorite_month(_wh(spark, folder).order_lines)


def customer_seasonal_affinity(spark, folder):
    return C.customer_seasonal_affinity(_wh(spark, folder).order_lines)


def customer_rfm(spark, folder):
    return C.customer_rfm(_wh(spark, folder).purchase_metrics(AS_OF))


def customer_lifecycle(spark, folder):
    w = _wh(spark, folder)
    return C.customer_lifecycle(w.customers, w.purchase_metrics(AS_OF))


def customer_segmentation(spark, folder):
    return _wh(spark, folder).segmentation(AS_OF)


def segment_summary(spark, folder):
    return C.segment_summary(_wh(spark, folder).segmentation(AS_OF))


# --------------------------------------------------------------------------- staff and products

def associate_leaderboard(spark, folder):
    w = _wh(spark, folder)
    return staff.associate_leaderboard(w.orders, w.order_items, w.memberships, AS_OF, w.settings)


def vintage_depletion(spark, folder):
    w = _wh(spark, folder)
    return staff.vintage_depletion(w.dim_product_variant, w.products, w.order_lines, AS_OF)


def house_account_sales(spark, folder):
    w = _wh(spark, folder)
    return staff.house_account_sales(w.order_items, w.dim_customer, AS_OF, w.settings)


# --------------------------------------------------------------------------- finance

def ledger_lines(spark, folder):
    return _wh(spark, folder).ledger_lines


def sales_receipts(spark, folder):
    return finance.sales_receipts(_wh(spark, folder).ledger_lines)


def sales_receipts_discounted(spark, folder):
    return finance.sales_receipts_discounted(_wh(spark, folder).ledger_lines)


def unfulfilled_receipts(spark, folder):
    return finance.unfulfilled_receipts(_wh(spark, folder).ledger_lines)


def unfulfilled_receipts_discounted(spark, folder):
    return finance.unfulfilled_receipts_discounted(_wh(spark, folder).ledger_lines)


def outstanding_receivables(spark, folder):
    return finance.outstanding_receivables(_wh(spark, folder).ledger_lines)


def no_charge_accounts(spark, folder):
    return _wh(spark, folder).no_charge_accounts


def no_charge_adjustments(spark, folder):
    w = _wh(spark, folder)
    return finance.no_charge_adjustments(w.ledger_lines, w.no_charge_accounts)


def export_ledger_totals(spark, folder):
    return finance.export_ledger_totals(_wh(spark, folder).table("export_ledger"))


def deferred_revenue(spark, folder):
    w = _wh(spark, folder)
    return finance.deferred_revenue(w.ledger_lines, finance.export_ledger_totals(w.table("export_ledger")))


# --------------------------------------------------------------------------- data quality

def check_not_null(spark, folder):
    w = _wh(spark, folder)
    defs = w.table("kpi_definitions")
    parts = [quality.check_not_null(defs, "kpi_definitions", c) for c in defs.columns]
    parts.append(quality.check_not_null(w.table("experience_attribution"), "experience_attribution", "attribution"))
    return quality._union(parts)


def check_unique(spark, folder):
    w = _wh(spark, folder)
    parts = [
        quality.check_unique(w.table("case_sizes"), "case_sizes", "sku"),
        quality.check_unique(w.table("experience_attribution"), "experience_attribution", "experience"),
        quality.check_unique(w.table("kpi_definitions"), "kpi_definitions", "kpi_id"),
        quality.check_unique(w.table("kpi_definitions"), "kpi_definitions", "kpi_code"),
        quality.check_unique(w.variants, "stage_product_variants", "sku"),
    ]
    return quality._union(parts)


def check_unique_combination(spark, folder):
    ledger = _wh(spark, folder).table("export_ledger")
    return quality.check_unique_combination(ledger, ["payment_date", "item", "class_code"])


def check_accepted_values(spark, folder):
    w = _wh(spark, folder)
    defs, attr = w.table("kpi_definitions"), w.table("experience_attribution")
    return quality._union([
        quality.check_accepted_values(defs, "kpi_definitions", "format", ["currency", "percent", "number"]),
        quality.check_accepted_values(defs, "kpi_definitions", "target_direction", ["up", "down"]),
        quality.check_accepted_values(attr, "experience_attribution", "attribution", list(revenue.ATTRIBUTIONS)),
    ])


def quarantine_bad_records(spark, folder):
    w = _wh(spark, folder)
    feeds = {name: (w.table(name), name in COMMERCE_FEEDS) for name in FEEDS}
    return quality.quarantine_feeds(feeds)


def feed_duplicate_report(spark, folder):
    w = _wh(spark, folder)
    return quality.duplicate_reports({name: w.table(name) for name in FEEDS})


# --------------------------------------------------------------------------- loads

RAW_TABLE_OF_FEED = {
    "order_feed": "raw_orders",
    "customer_feed": "raw_customers",
    "membership_feed": "raw_memberships",
    "product_feed": "raw_products",
    "guest_feed": "raw_guests",
    "reservation_feed": "raw_reservations",
}


def load_raw_table(spark: SparkSession, folder: str, feed: str, root: str | None = None) -> BucketedTable:
    """Load one landed feed into its raw table (a fresh one unless ``root`` is given)."""
    table = BucketedTable(spark, root or new_table_path(spark, RAW_TABLE_OF_FEED[feed]))
    rows = read_feed(spark, folder, feed)
    now = dt.datetime.now(dt.timezone.utc)
    if feed in COMMERCE_FEEDS:
        incremental.load_commerce_batch(table, rows, now)
    else:
        incremental.load_export_files(table, rows, now)
    return table


def read_feed(spark, folder, feed):
    return _wh(spark, folder).table(feed)


def raw_orders_load(spark, folder):
    return load_raw_table(spark, folder, "order_feed").read().drop("position")


def raw_customers_load(spark, folder):
    return load_raw_table(spark, folder, "customer_feed").read().drop("position")


def raw_memberships_load(spark, folder):
    return load_raw_table(spark, folder, "membership_feed").read().drop("position")


def raw_products_load(spark, folder):
    return load_raw_table(spark, folder, "product_feed").read().drop("position")


def raw_guests_load(spark, folder):
    return load_raw_table(spark, folder, "guest_feed").read()


def raw_reservations_load(spark, folder):
    return load_raw_table(spark, folder, "reservation_feed").read()


def raw_source_tests(spark, folder):
    tables = {RAW_TABLE_OF_FEED[f]: load_raw_table(spark, folder, f).read() for f in FEEDS}
    return quality.source_tests(tables, _wh(spark, folder).table("experience_attribution"))


def load_watermarks(spark, folder):
    """High watermark of each commerce entity: the latest fetch time of a valid row."""
    w = _wh(spark, folder)
    parts = []
    for feed in COMMERCE_FEEDS:
        entity = ENTITY_OF_FEED[feed]
        valid = w.table(feed).filter(valid_id(F.col("id")))
        parts.append(valid.agg(F.max("fetched_at").alias("watermark")).select(F.lit(entity).alias("entity"), "watermark"))
    out = quality._union(parts)
    return out.select(
        "entity",
        "watermark",
        ((F.col("entity") == "products") | F.col("watermark").isNull()).alias("full_load"),
        F.to_date("watermark").alias("since_date"),
    )


def latest_export_file(spark, folder):
    w = _wh(spark, folder)
    return landing.latest_export(w.table("guest_feed"), "guest-profile").unionByName(
        landing.latest_export(w.table("reservation_feed"), "reservation")
    )


def orders_incremental_merge(spark, folder):
    """Stage orders from an earlier load, then merge what a later load brought in."""
    w = _wh(spark, folder)
    feed = w.table("order_feed")
    cut = incremental.median_fetch_time(feed)
    raw = BucketedTable(spark, new_table_path(spark, "raw_orders"))
    now = dt.datetime.now(dt.timezone.utc)
    incremental.load_commerce_batch(raw, feed.filter(F.col("fetched_at") <= incremental.instant(cut)), now)
    staged_table = VersionedTable(spark, new_table_path(spark, "staged_orders"))
    first = raw.read()
    staged_table.commit(staging.stage_orders(staging.current_orders(incremental.commerce_current_from_raw(first)), w.tz))
    incremental.load_commerce_batch(raw, feed, now)
    staged = staged_table.read()
    new_raw = incremental.newer_than_staged(raw.read(), staged, w.settings)
    fresh = staging.stage_orders(staging.current_orders(incremental.commerce_current_from_raw(new_raw)), w.tz)
    fresh = incremental.latest_per_key(
        fresh.withColumn("_updated", F.col("updated_at")), ["order_id"], "_updated", "load_ts"
    ).drop("_updated")
    staged_table.commit(incremental.upsert(staged, fresh.select(*staged.columns), ["order_id"]))
    return staged_table.read().select("order_id", "paid_at", "fulfilled_at", "payment_status", "subtotal", "load_ts")


def order_items_late_window_refresh(spark, folder):
    """First build of staged items, then a refresh of orders updated inside the lookback."""
    w = _wh(spark, folder)
    feed = w.table("order_feed")
    cut = incremental.median_fetch_time(feed)
    early = staging.current_orders(feed.filter(F.col("fetched_at") <= incremental.instant(cut)))

    def items(current):
        rows = staging.order_item_rows(current, w.tz).select(*staging.STAGED_ITEM_COLUMNS, "order_updated_at")
        return star.one_line_per_item(rows)

    table = VersionedTable(spark, new_table_path(spark, "staged_order_items"))
    table.commit(items(early).withColumn("refreshed", F.lit(False)))
    first = table.read()
    since = incremental.late_window_start(first, w.settings.late_lookback_days)
    if since is not None:
        changed = incremental.orders_updated_since(w.current_orders, since)
        refresh = items(changed).withColumn("refreshed", F.lit(True))
        table.commit(incremental.upsert(first, refresh.select(*first.columns), ["order_item_id"]))
    return table.read().select("order_item_id", "order_id", "quantity", "price", "paid_at", "fulfilled_at", "refreshed")


def hourly_refresh(spark, folder):
    """One whole refresh cycle into a fresh warehouse root; reports the tables written."""
    return hourly.hourly_refresh(spark, folder, new_table_path(spark, "warehouse"), AS_OF)
