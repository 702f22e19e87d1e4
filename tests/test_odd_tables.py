"""Jobs run over the odd sample (nulls, repeated rows and keys) and keep their grain.

The odd sample holds every table with missing values, exact repeats and
repeated keys. Each job below must still produce one row per its key, with
no key column null.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellarbook.plans import jobs

# Child collections are one row per array element; the same child id may sit
# in two parents, so their grain is checked on the facts that promise it.
GRAIN = {
    "stage_orders": ["order_id"],
    "stage_order_addresses": ["order_id", "address_type"],
    "stage_order_promotions": ["order_id", "promotion_line_id"],
    "stage_customers": ["customer_id"],
    "stage_customer_emails": ["customer_id", "email_id"],
    "stage_customer_tags": ["customer_id", "tag_position"],
    "stage_customer_groups": ["customer_id", "group_position"],
    "stage_products": ["product_id"],
    "stage_memberships": ["membership_id"],
    "stage_guests": ["guest_id"],
    "stage_reservations": ["reservation_id"],
    "dim_customer": ["customer_id"],
    "dim_experience": ["experience_name"],
    "fct_order": ["order_id"],
    "fct_order_item": ["order_item_id"],
    "fct_reservation": ["reservation_id"],
    "daily_sales": ["order_date"],
    "daily_visitors": ["visit_date"],
    "active_members_daily": ["activity_date"],
    "membership_flow_daily": ["flow_date"],
    "customer_ltv": ["customer_id"],
    "customer_geography": ["customer_id"],
    "customer_purchase_metrics": ["customer_id"],
    "customer_channel_mix": ["customer_id"],
    "customer_primary_associate": ["customer_id"],
    "customer_club_history": ["customer_id"],
    "customer_price_tier": ["customer_id"],
    "customer_top_preferences": ["customer_id"],
    "customer_favorite_month": ["customer_id"],
    "customer_seasonal_affinity": ["customer_id"],
    "customer_rfm": ["customer_id"],
    "customer_lifecycle": ["customer_id"],
    "raw_orders_load": ["id"],
    "raw_customers_load": ["id"],
    "raw_guests_load": ["id"],
    "raw_reservations_load": ["id"],
    "load_watermarks": ["entity"],
    "feed_duplicate_report": ["feed"],
    "export_ledger_totals": ["payment_date", "item", "class_code"],
}

# Keys that may legitimately be null (a group of their own).
NULLABLE = {("daily_sales", "order_date"), ("export_ledger_totals", "class_code")}


@pytest.fixture(scope="module")
def odd(data_dir) -> str:
    return str(data_dir / "odd")


@pytest.mark.parametrize("name", sorted(GRAIN))
def test_grain_holds_on_odd_rows(spark, odd, name):
    keys = GRAIN[name]
    result = getattr(jobs, name)(spark, odd)
    strict = [k for k in keys if (name, k) not in NULLABLE]
    if strict:
        any_null = F.lit(False)
        for k in strict:
            any_null = any_null | F.col(k).isNull()
        nulls = result.filter(any_null).count()
        assert nulls == 0
    repeated = result.groupBy(*keys).count().filter("count > 1").count()
    assert repeated == 0


@pytest.mark.parametrize("name", ["daily_revenue", "kpi_dashboard", "sales_receipts", "deferred_revenue",
                                  "customer_segmentation", "segment_summary", "quarantine_bad_records"])
def test_reports_run_on_odd_rows(spark, odd, name):
    assert getattr(jobs, name)(spark, odd).count() >= 0
