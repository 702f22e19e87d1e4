"""Jobs that keep persistent tables up to date: snapshots, postings, repairs and merges.

Each job writes under the shared folder named by ``spark.checkpoint.dir`` and
returns what the table holds afterwards.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarbook.config import DEFAULT_AS_OF
from cellarbook.functions.documents import CUSTOMER, MEMBERSHIP, ORDER, PRODUCT, is_json_object
from cellarbook.functions.text import valid_id
from cellarbook.operators import customers as C
from cellarbook.operators import finance, history, incremental, kpi, quality, staging
from cellarbook.operators.current import commerce_version, current_before, current_commerce, with_next_load
from cellarbook.plans import staged
from cellarbook.plans.warehouse import Warehouse
from cellarbook.session import materialize, new_table_path, run_together
from cellarbook.sources.buckets import BucketedTable
from cellarbook.sources.store import VersionedTable
from cellarbook.sources.tables import COMMERCE_FEEDS

log = logging.getLogger(__name__)

# Month ends of the example segment history.
FIRST_SNAPSHOT = dt.date(2025, 1, 31)
SNAPSHOTS = 13
# Load time between the two loads of the example merge under changed columns.
COLUMN_CHANGE = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def _micros(moment: dt.datetime) -> int:
    return (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


# --------------------------------------------------------------------------- segment history

def month_ends(first: dt.date, count: int) -> list[dt.date]:
    """``count`` successive month ends, beginning with that of ``first``'s month."""
    months = [first.year * 12 + first.month + i for i in range(count)]
    return [dt.date(m // 12, m % 12 + 1, 1) - dt.timedelta(days=1) for m in months]


def document_versions(w: Warehouse) -> dict[str, DataFrame]:
    """The documents that each load of the commerce feeds brought, parsed and written once."""
    feeds = {
        "current_orders": ("order_feed", ORDER),
        "current_customers": ("customer_feed", CUSTOMER),
        "current_products": ("product_feed", PRODUCT),
        "current_memberships": ("membership_feed", MEMBERSHIP),
    }
    return {
        name: materialize(with_next_load(current_commerce(w.table(feed), schema, every_load=True)))
        for name, (feed, schema) in feeds.items()
    }


def record_segments(spark: SparkSession, folder: str, versions: dict[str, DataFrame], history: str, day: dt.date) -> None:
    """Write the segment labels of ``day``, as known at its end (UTC), to the history.

    Each day is a partition folder of its own, so a repeated refresh replaces
    its own date and no other.
    """
    end = incremental.instant(_micros(dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)))
    w = Warehouse(spark, folder)
    for name, documents in versions.items():
        w.pin(name, current_before(documents, end))
    clubs = C.customer_club_history(w.customers, w.memberships, day).select("customer_id", "club_engagement")
    labels = C.customer_lifecycle(w.customers, w.purchase_metrics(day)).join(clubs, "customer_id")
    labels.write.mode("overwrite").parquet(f"{history}/snapshot_date={day.isoformat()}")


def customer_segment_history(spark, folder):
    """Month-end segment labels per customer, with the stage of the month before."""
    snapshots = new_table_path(spark, "customer_segments")
    versions = document_versions(Warehouse(spark, folder))
    days = month_ends(FIRST_SNAPSHOT, SNAPSHOTS)
    run_together([partial(record_segments, spark, folder, versions, snapshots, day) for day in days], at_once=4)
    return C.segment_moves(spark.read.parquet(snapshots))


# --------------------------------------------------------------------------- export ledger

def post_deferred_revenue(lines: DataFrame, ledger: str, posted_at: dt.datetime) -> DataFrame:
    """Append what is still due to the ledger folder; return the rows of this posting.

    Earlier files of the ledger are never rewritten. What was posted counts as
    exported from then on, so posting again adds nothing.
    """
    spark = lines.sparkSession
    exported = finance.export_ledger_totals(spark.read.parquet(ledger))
    entries = finance.export_entries(finance.deferred_revenue(lines, exported))
    moment = incremental.instant(_micros(posted_at))
    entries.withColumn("exported_at", moment).write.mode("append").parquet(ledger)
    return spark.read.parquet(ledger).filter(F.col("exported_at") == moment)


def deferred_revenue_export_post(spark, folder):
    """Post the deferred revenue that the export ledger does not hold yet."""
    w = Warehouse(spark, folder)
    ledger = new_table_path(spark, "export_ledger")
    w.table("export_ledger").write.parquet(ledger)
    return post_deferred_revenue(w.ledger_lines, ledger, dt.datetime.now(dt.timezone.utc))


# --------------------------------------------------------------------------- duplicate repair

def repair_table(raw: DataFrame, table: VersionedTable) -> DataFrame:
    """Replace ``table``, now holding ``raw``, by one row per id; leave it as it is without duplicates.

    Returns the kept rows with the number of rows removed for each.
    """
    repaired = materialize(quality.without_repeated_ids(raw))
    removed = repaired.agg(F.sum("removed")).first()[0] or 0
    log.info("%s: %d duplicate rows", table.root, removed)
    if removed:
        table.commit(repaired.drop("removed"))
    return repaired


def raw_duplicate_repair(spark, folder):
    """Repair every commerce feed as a raw table that has gathered repeated ids."""
    w = Warehouse(spark, folder)
    parts = []
    for name in COMMERCE_FEEDS:
        repaired = repair_table(w.table(name), VersionedTable(spark, new_table_path(spark, name)))
        parts.append(repaired.select(
            F.lit(name).alias("feed"), "id", F.col("fetched_at").alias("last_processed_at"), "data", "removed"
        ))
    return quality._union(parts)


# --------------------------------------------------------------------------- edited orders

def edited_orders(current: DataFrame, edits: DataFrame) -> DataFrame:
    """Current documents of ``edits`` that are no older than those of ``current``."""
    before = current.select("id", commerce_version().alias("before"))
    return (
        edits.withColumn("version", commerce_version())
        .join(before, "id", "left")
        .filter(F.col("before").isNull() | (F.col("version") >= F.col("before")))
        .select(*edits.columns)
    )


def stage_order_item_refresh_removal(spark, folder):
    """Staged order lines after edits: an edited order's lines are replaced as a whole."""
    w = Warehouse(spark, folder)
    columns = ["order_id", "order_item_id", "sku", "quantity", "price", "paid_at"]
    table = VersionedTable(spark, new_table_path(spark, "staged_order_lines"))
    table.commit(w.order_items.select(*columns).withColumn("rebuilt", F.lit(False)))
    edits = staging.current_orders(w.table("order_edit_feed"))
    edited = materialize(edited_orders(w.current_orders, edits))
    kept = table.read().join(edited.select(F.col("id").alias("order_id")), "order_id", "left_anti")
    rebuilt = staging.stage_order_items(edited, w.tz).select(*columns).withColumn("rebuilt", F.lit(True))
    table.commit(kept.unionByName(rebuilt))
    return table.read()


# --------------------------------------------------------------------------- changed columns

def staged_orders_schema_change(spark, folder):
    """Merge a load with other columns into stored orders, once per way to treat the change."""
    w = Warehouse(spark, folder)
    change = incremental.instant(_micros(COLUMN_CHANGE))
    early = staging.current_orders(w.table("order_feed").filter(F.col("fetched_at") < change))
    first = materialize(staging.stage_orders(early, w.tz).select("order_id", "channel", "payment_status"))
    second = materialize(w.orders.filter(F.col("load_ts") >= change).select("order_id", "channel", "total"))
    parts = []
    for setting in incremental.COLUMN_CHANGES:
        table = VersionedTable(spark, new_table_path(spark, f"staged_orders_{setting}"))
        table.commit(first)
        table.commit(incremental.upsert_changed(table.read(), second, ["order_id"], setting))
        stored = table.read()

        def column(name: str, kind: str) -> Column:
            return (F.col(name) if name in stored.columns else F.lit(None)).cast(kind).alias(name)

        parts.append(stored.select(
            F.lit(setting).alias("setting"), "order_id", "channel",
            column("payment_status", "string"), column("total", "bigint"),
            F.lit(",".join(sorted(stored.columns))).alias("table_columns"),
        ))
    return quality._union(parts)


# --------------------------------------------------------------------------- dashboard history

def kpi_series_backfill_range(spark, folder):
    """Dashboard snapshots of the 28 days up to the reporting date, rebuilt in one pass."""
    w = Warehouse(spark, folder)
    facts = kpi.kpi_daily(w.daily_revenue(DEFAULT_AS_OF), w.table("kpi_definitions"))
    table = VersionedTable(spark, new_table_path(spark, "kpi_dashboard_history"))
    first = DEFAULT_AS_OF - dt.timedelta(days=27)
    table.commit(kpi.kpi_snapshots(facts, first, DEFAULT_AS_OF, w.settings), partition_by=["as_of_date"])
    return table.read()


# --------------------------------------------------------------------------- loads and staged tables

def refresh_run_log(spark, folder):
    """Load the commerce feeds year by year into tables that are kept, and log what each load did.

    After the last load the customer segmentation and the KPI cards are rebuilt from the
    kept tables and written beside them.
    """
    root, source = new_table_path(spark, "refresh"), Warehouse(spark, folder)

    def load_all(feed: str) -> list[tuple]:
        rows, log_rows = source.table(feed).withColumn("load_year", F.year("fetched_at")), []
        bad = ~(F.coalesce(valid_id(F.col("id")), F.lit(False)) & is_json_object(F.col("data")))
        years = rows.groupBy("load_year").agg(F.count("*").alias("n"), F.count_if(bad).alias("bad"))
        for year in sorted(years.collect(), key=lambda y: y.load_year):
            load = rows.where(F.col("load_year") == year.load_year).drop("load_year")
            counts = staged.load_and_count(spark, root, feed, load)
            tables = staged.restage(spark, root, feed, source.settings)
            log_rows.append((feed, year.load_year, year.n, year.bad, *counts))
        for name, stored in tables.items() if log_rows else ():
            source.pin(name, stored)
        return log_rows

    log_rows = sum(run_together([partial(load_all, feed) for feed in COMMERCE_FEEDS]), [])
    marts = {"customer_segmentation": source.segmentation(DEFAULT_AS_OF)} | source.kpi_cards(DEFAULT_AS_OF)
    run_together([partial(VersionedTable(spark, f"{root}/{name}").commit, mart) for name, mart in marts.items()])
    return spark.createDataFrame(
        log_rows,
        "feed string, load_year int, rows_read bigint, bad_rows bigint, new_ids bigint, replaced_ids bigint, staged_ids bigint",
    )


# --------------------------------------------------------------------------- restated sales

def load_sales(spark: SparkSession, root: str, feeds: list[DataFrame], tz: str) -> None:
    """Apply loads to the daily sales totals below ``root`` and log every restated day.

    Only the changed orders and the days they touch are read and rewritten: each change
    takes the order's old amount off its day and adds the new one. Loads must come in
    order of time, and a load that was applied before changes nothing.
    """
    orders, totals = BucketedTable(spark, f"{root}/order_sales", "order_id"), BucketedTable(spark, f"{root}/daily_sales", "sales_date")
    versions = materialize(history.sale_versions(feeds, tz))
    before = orders.read_keys(versions)
    if before is not None:
        stored = before.select("order_id", F.col("loaded_at").alias("stored_at"))
        versions = versions.join(stored, "order_id", "left").filter("stored_at is null or loaded_at > stored_at").drop("stored_at")
    changes = materialize(history.sale_differences(versions, before))
    known = totals.read_keys(changes)
    by_load = Window.partitionBy("sales_date").orderBy("loaded_at")
    running = F.sum("change_amount").over(by_load)
    if known is not None:
        changes = changes.join(known.select("sales_date", F.col("total").alias("known")), "sales_date", "left")
        running = running + F.coalesce("known", F.lit(0))
    changes = changes.withColumn("total_after", running.cast("decimal(18,2)"))
    restated = changes.select("loaded_at", "sales_date", "orders_changed", "change_amount", "total_after")
    restated.write.mode("append").parquet(f"{root}/restatements")
    day_totals = restated.groupBy("sales_date").agg(F.max_by("total_after", "loaded_at").alias("total"))
    totals.replace(restated, day_totals)
    last = versions.groupBy("order_id").agg(F.max_by(F.struct("loaded_at", "sales_date", "amount"), "loaded_at").alias("v"))
    orders.replace(versions, last.select("order_id", "v.*"))


def revenue_restatements(spark, folder):
    """How each load of new and edited orders changed the sales of past days; applied in two parts."""
    w, root = Warehouse(spark, folder), new_table_path(spark, "sales")
    feeds = [w.table("order_feed"), w.table("order_edit_feed")]
    cut = incremental.instant(incremental.median_fetch_time(feeds[0]))
    for part in (F.col("fetched_at") <= cut, F.col("fetched_at") > cut):
        load_sales(spark, root, [feed.filter(part) for feed in feeds], w.tz)
    return spark.read.parquet(f"{root}/restatements")


# --------------------------------------------------------------------------- customers over time

def customer_profile_history(spark, folder):
    """Every past state of a customer's profile, with the span of time in which it held."""
    w = Warehouse(spark, folder)
    versions = current_commerce(w.table("customer_feed"), CUSTOMER, every_load=True)
    return history.profile_spans(staging.stage_customers(versions, w.tz))


def rolling_buyers(spark, folder):
    """Distinct customers of the last 1, 28, 90 and 365 days, for every day and channel."""
    w = Warehouse(spark, folder)
    return history.rolling_buyers(w.fct_order, w.settings.history_floor, DEFAULT_AS_OF)
