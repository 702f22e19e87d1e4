"""The hourly refresh: land, clean and upsert, restage, rebuild, export, snapshot.

One call runs the whole cycle against a warehouse root on shared storage:

1. every landed feed is cleaned and upserted into its raw table (from the
   table's watermark on), and rows with unusable ids or documents are written
   to the quarantine table;
2. usable documents are merged into the tables of current documents, the staged
   rows of changed documents are replaced, and dimensions and facts are rebuilt
   (the order fact partitioned by paid month). A truncated refetch goes to the
   raw and quarantine tables only, so it never hides the version before it;
3. the daily tables, staff and product reports, KPI facts, finance exports and
   customer scores are rebuilt, and deferred revenue that was exported is
   recorded in the warehouse's own export ledger, so the next refresh exports
   only differences;
4. the KPI dashboard's recomputed as-of dates replace theirs in the snapshot
   history, older snapshots staying frozen.

Every table is written as a new version (see
:class:`cellarbook.sources.store.VersionedTable`), so a failed step can be
rerun and readers never see a half-written table.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.config import DEFAULT_SETTINGS, Settings
from cellarbook.operators import customers as C
from cellarbook.operators import finance, incremental, kpi, quality, revenue, staff, star
from cellarbook.plans import staged
from cellarbook.plans.warehouse import Warehouse
from cellarbook.session import run_together
from cellarbook.sources.buckets import BucketedTable
from cellarbook.sources.store import VersionedTable
from cellarbook.sources.tables import COMMERCE_FEEDS, FEEDS, read_table, spread_rows

RAW_NAMES = {
    "order_feed": "raw_orders",
    "customer_feed": "raw_customers",
    "membership_feed": "raw_memberships",
    "product_feed": "raw_products",
    "guest_feed": "raw_guests",
    "reservation_feed": "raw_reservations",
}


def record_exported(ledger: VersionedTable, exported: DataFrame, posted_at: dt.datetime) -> None:
    """Add exported deferred revenue to the ledger; a refresh without any leaves it as it is."""
    if not exported.isEmpty():
        entries = finance.export_entries(exported).withColumn("exported_at", F.lit(posted_at))
        ledger.commit(ledger.read().unionByName(entries))


def hourly_refresh(
    spark: SparkSession, landed: str, root: str, as_of: dt.date, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run one refresh cycle; returns ``(step, table, rows)`` for every table written."""
    now = dt.datetime.now(dt.timezone.utc)
    written: list[tuple[str, str, int]] = []

    def table(name: str) -> VersionedTable:
        return VersionedTable(spark, f"{root.rstrip('/')}/{name}")

    def publish(step: str, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        t = table(name)
        t.commit(df, partition_by=partition_by)
        stored = t.read()
        written.append((step, name, stored.count()))
        return stored

    # 1. land: quarantine, then clean and upsert every feed into its raw table
    spread = [partial(spread_rows, read_table(spark, landed, name)) for name in FEEDS]
    feeds = dict(zip(FEEDS, run_together(spread)))
    publish("land", "quarantine", quality.quarantine_feeds({n: (df, n in COMMERCE_FEEDS) for n, df in feeds.items()}))

    def load_raw(name: str) -> None:
        t = BucketedTable(spark, f"{root.rstrip('/')}/{RAW_NAMES[name]}")
        load = incremental.load_commerce_batch if name in COMMERCE_FEEDS else incremental.load_export_files
        load(t, feeds[name], now)
        written.append(("land", RAW_NAMES[name], t.read().count()))

    run_together([partial(load_raw, name) for name in FEEDS])

    # 2. merge usable documents into the current ones, restage what changed, rebuild the star schema
    w = Warehouse(spark, landed, settings)

    def restage(name: str) -> None:
        staged.load_documents(spark, root, name, feeds[name])
        for table_name, rows in staged.restage(spark, root, name, settings).items():
            w.pin(table_name, rows)
            written.append(("stage", table_name, rows.count()))

    run_together([partial(restage, name) for name in FEEDS])
    w.pin("reservations", publish("stage", "staged_reservations", w.reservations))
    w.pin("dim_customer", publish("marts", "dim_customer", w.dim_customer))
    w.pin("dim_product_variant", publish("marts", "dim_product_variant", w.dim_product_variant))
    # An experience that left the lookup keeps the attribution of the previous refresh.
    experiences = star.dim_experience(
        w.reservations, w.table("experience_attribution"), table("dim_experience").read())
    w.pin("dim_experience", publish("marts", "dim_experience", experiences))
    publish("marts", "fct_order", w.fct_order.withColumn("paid_month", F.trunc("order_date_key", "month")),
                     partition_by=["paid_month"])
    publish("marts", "fct_order_item", w.fct_order_item)
    w.pin("fct_reservation", publish("marts", "fct_reservation", w.fct_reservation))

    # 3. daily tables, reports, KPI facts, finance exports, customer scores
    daily = publish("marts", "agg_daily_revenue", w.daily_revenue(as_of))
    publish("marts", "daily_revenue_chart",
            revenue.daily_revenue_chart(spark, w.order_revenue, w.fct_reservation, as_of, settings))
    publish("marts", "daily_sales", revenue.daily_sales(w.fct_order))
    publish("marts", "daily_visitors", revenue.daily_visitors(spark, w.fct_reservation, as_of))
    publish("marts", "associate_leaderboard",
            staff.associate_leaderboard(w.orders, w.order_items, w.memberships, as_of, settings))
    publish("marts", "vintage_depletion",
            staff.vintage_depletion(w.dim_product_variant, w.products, w.order_lines, as_of))
    publish("marts", "house_account_sales",
            staff.house_account_sales(w.order_items, w.dim_customer, as_of, settings))
    facts = publish("kpi", "fact_kpi_daily", kpi.kpi_daily(daily, w.table("kpi_definitions")))
    lines = publish("finance", "ledger_lines", w.ledger_lines)
    publish("finance", "sales_receipts", finance.sales_receipts(lines), partition_by=["route"])
    publish("finance", "sales_receipts_discounted", finance.sales_receipts_discounted(lines), partition_by=["route"])
    publish("finance", "unfulfilled_receipts", finance.unfulfilled_receipts(lines))
    publish("finance", "unfulfilled_receipts_discounted", finance.unfulfilled_receipts_discounted(lines))
    publish("finance", "outstanding_receivables", finance.outstanding_receivables(lines))
    publish("finance", "no_charge_adjustments", finance.no_charge_adjustments(lines, w.no_charge_accounts))
    ledger = table("export_ledger")
    if not ledger.exists():
        ledger.commit(w.table("export_ledger"))
    due = publish("finance", "deferred_revenue",
                  finance.deferred_revenue(lines, finance.export_ledger_totals(ledger.read())))
    record_exported(ledger, due, now)
    metrics = w.purchase_metrics(as_of)
    publish("marts", "customer_rfm", C.customer_rfm(metrics))

    publish("marts", "customer_segmentation", w.segmentation(as_of))
    run_together([partial(publish, "kpi", name, card) for name, card in w.kpi_cards(as_of).items()])

    # 4. dashboard snapshots: replace only the recomputed as-of dates
    history = table("agg_kpi_dashboard")
    fresh = kpi.kpi_dashboard(facts, as_of, settings)
    current = history.read()
    merged = fresh if current is None else kpi.snapshot_backfill(current, fresh)
    publish("kpi", "agg_kpi_dashboard", merged, partition_by=["as_of_date"])
    return spark.createDataFrame(written, "step string, table string, rows bigint")
