"""Daily revenue, dashboard, accounting exports and staff reports on a few made-up rows with known results."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from cellarbook.config import Settings
from cellarbook.operators import finance, kpi, revenue, staff
from cellarbook.plans.hourly import record_exported
from cellarbook.session import new_table_path
from cellarbook.sources.store import VersionedTable

D = dt.date
DAY, NEXT = D(2024, 7, 2), D(2024, 7, 3)
AS_OF = D(2025, 3, 15)


def plain(row, *names):
    """Values of a row, decimals as floats."""
    return [float(v) if isinstance(v, Decimal) else v for v in (row[n] for n in names)]


@pytest.fixture(scope="module")
def orders(spark):
    rows = [
        ("wine", DAY, "POS", None, None, None, None, None, 100, 0, 3, 4),
        ("flagged false", DAY, "POS", None, None, "false", "false", None, 50, 0, 1, 2),
        ("club", DAY, "Club", None, None, None, None, None, 200, 10, 6, 6),
        ("web", DAY, "Web", None, None, None, None, None, 80, 5, 2, 2),
        ("phone", DAY, "Inbound", None, None, None, None, None, 70, 0, 1, 1),
        ("held a day later", DAY, "POS", None, None, "Event Fee", "true", str(NEXT), 300, 0, 0, 1),
        ("event wine", DAY, "POS", None, None, "Event Wine", "true", None, 90, 0, 12, 12),
        ("vendor", DAY, "POS", "Tock", None, None, None, None, 40, 0, 0, 1),
        ("unpaid", None, "POS", None, None, None, None, None, 999, 99, 9, 9),
    ]
    return spark.createDataFrame(
        rows, "order_id string, paid_date date, channel string, vendor string, lounge string, event string, "
        "specific string, realization string, subtotal int, shipping int, wine_qty long, item_qty long")


@pytest.fixture(scope="module")
def visits(spark):
    rows = [(DAY, "Tasting Room", 4, 60), (DAY, "Club", 2, 20), (DAY, "Event", 6, 150), (DAY, "No Pay", 1, 0),
            (DAY, "Tasting Room", None, 10)]
    return spark.createDataFrame(rows, "visit_date date, attribution string, party_size int, final_total int")


def test_streams_by_rule_set(orders, visits):
    found = {(r["rule_set"], r["revenue_date"], r["stream"]): float(r["amount"])
             for r in revenue.attribute_revenue(orders, visits).collect()}
    assert found["strict", DAY, "tasting_room_wine"] == 100
    assert found["lenient", DAY, "tasting_room_wine"] == 150
    assert found["strict", DAY, "event_fees_orders"] == found["lenient", NEXT, "event_fees_orders"] == 300
    assert ("lenient", DAY, "event_fees_orders") not in found
    assert sum(v for (rules, _, _), v in found.items() if rules == "lenient") == 1145


def test_all_measures_of_a_day(spark, orders, visits):
    members = spark.createDataFrame(
        [(D(2024, 6, 1), None, "Active"), (DAY, None, "Active"), (D(2024, 6, 15), DAY, "Cancelled"), (DAY, None, None)],
        "signup_date date, cancel_date date, status string")
    settings = Settings(history_floor=D(2024, 6, 30))
    daily = revenue.daily_revenue(spark, orders, visits, members, D(2024, 7, 4), settings).collect()
    days = {r["date_day"]: r for r in daily}
    assert len(daily) == len(days) == 5
    assert plain(days[DAY], *revenue.MEASURES) == [
        150, 70, 220, 200, 20, 220, 80, 70, 0, 150, 150, 90, 15, 845,  # revenue
        5, 13, 3.25, 4, 6, 18.4615, 25, 2.0833,  # visits, guests and volume
        3, 2, 1, 1, 200, 4, 112.5, 1, 3,  # club and orders
    ]
    assert plain(days[NEXT], "event_fees_orders_revenue", "total_daily_revenue", "total_reservations") == [300, 300, 0]
    assert plain(days[D(2024, 6, 30)], "fiscal_year_period", "total_active_club_membership") == ["Previous", 2]
    assert days[DAY]["fiscal_year_period"] == "Current"


def test_dashboard_periods_and_payload(spark):
    facts = spark.createDataFrame(
        [(1, 0, day, Decimal(v)) for day, v in [
            (D(2025, 3, 1), 10), (AS_OF, 5), (D(2025, 2, 16), 3), (D(2025, 1, 1), 2), (D(2024, 7, 1), 7),
            (D(2024, 3, 10), 4), (D(2024, 3, 16), 9), (D(2024, 2, 15), 6), (D(2025, 3, 16), 1000)]],
        "kpi_id int, entity_id int, date_key date, value decimal(28,4)")
    board = kpi.kpi_dashboard(facts, AS_OF, Settings(dashboard_backfill_days=0))
    row, = board.collect()

    def period(name):
        return plain(row, *[f"{name}_{part}" for part in ("value", "prior", "delta", "delta_pct")])

    assert period("mtd") == [15, 4, 11, 275]
    assert period("qtd") == [20, 10, 10, 100]
    assert period("ytd") == [27, 10, 17, 170]
    assert period("last28") == [18, 4, 14, 350]
    assert period("mar")[:2] == [15, 13]
    assert period("q3")[:2] == [20, 19]
    assert period("jul") == [7, None, None, None]
    payload = json.loads(kpi.kpi_payload(board).first()["payload"])
    assert (payload["as_of"], payload["current_fiscal_year"], payload["previous_fiscal_year"]) == ("2025-03-15", "FY2025", "FY2024")
    assert payload["mtd"] == {"v": 15, "p": 4, "d": 11, "dp": 275}


@pytest.fixture(scope="module")
def ledger(spark):
    may, later, june = D(2024, 5, 3), D(2024, 5, 20), D(2024, 6, 2)
    rows = [
        ("full price", "c1", None, None, "Wine", may, later, "Club", "Pickup", 24, 240, "CA"),
        ("discounted", "c1", None, None, "Wine", may, later, "Club", "Pickup", 24, 192, "CA"),
        ("open", "c1", None, None, "Wine", may, None, "Web", "Ship", 6, 60, "NV"),
        ("open, refunded", "c1", None, "r", "Wine", may, None, "Web", "Ship", 6, 60, "NV"),
        ("next month", "c1", None, None, "Wine", may, june, "Web", "Ship", 12, 120, "CA"),
        ("next month, refunded", "c1", None, "r", "Wine", may, june, "Web", "Ship", 12, 120, "CA"),
        ("no charge", "c9", None, None, "Wine", may, later, "POS", "Pickup", 12, 0, "CA"),
        ("vendor", "c1", "Tock", None, "Wine", may, later, "Club", "Pickup", 24, 240, "CA"),
        ("tasting", "c1", None, None, "Tasting", may, later, "Club", "Pickup", 24, 240, "CA"),
    ]
    lines = spark.createDataFrame(
        rows, "order_item_id string, customer_id string, external_order_vendor string, refund_order_id string, "
        "item_type string, paid_date date, fulfilled_date date, channel string, delivery_method string, quantity int, "
        "product_subtotal int, state_code string",
    ).selectExpr(
        "* except (product_subtotal)", "cast(product_subtotal as decimal(18,2)) product_subtotal", "order_item_id order_id",
        "'A' sku", "cast(null as string) linked_order_id", "cast(null as string) fulfillment_status",
        "cast(120 as decimal(18,2)) extrapolated_price", "12 case_size", "'Case' unit", "cast(null as string) event_fee_or_wine")
    return finance.ledger_lines(lines, spark.sql("select 'A' sku, cast(10 as decimal(18,2)) price"))


def test_receipts_and_receivables(ledger):
    end = D(2024, 5, 31)
    names = ["customer", "transaction_date", "ref_number", "class_code", "item", "price", "quantity"]
    receipt, = finance.sales_receipts(ledger).collect()
    assert plain(receipt, *names) == ["Club Pickup & Carry Out", end, "MayC7.1", "54 Wine Club", "A", 120, 2]
    receipt, = finance.sales_receipts_discounted(ledger).collect()
    assert plain(receipt, *names, "unit_price") == ["Club Pickup & Carry Out", end, "MayC7.1", "54 Wine Club", "A", 96, 2, 8]
    receipt, = finance.unfulfilled_receipts(ledger).collect()
    assert plain(receipt, "transaction_date", "class_code", "price", "quantity") == [end, "56 Ecommerce", 120, 0.5]
    assert finance.unfulfilled_receipts_discounted(ledger).isEmpty()
    due, = finance.outstanding_receivables(ledger).collect()
    assert plain(due, "display_time", "quantity", "value_on_street") == ["2024 - May", 0.5, 60]


def test_adjustments_and_deferred_revenue(spark, ledger):
    accounts = spark.createDataFrame([("c9", "House", "80 Admin", "6000")],
                                     "customer_id string, full_name string, no_charge_class string, no_charge_gl string")
    row, = finance.no_charge_adjustments(ledger, accounts).collect()
    assert plain(row, "ref_number", "account", "quantity", "customer") == ["MayInvAdj1", "6000", -1, "House"]
    exported = spark.sql("select date'2024-05-31' payment_date, 'A' item, '56 Ecommerce' class_code, "
                         "cast(0.25 as decimal(18,5)) exported_quantity")
    row, = finance.deferred_revenue(ledger, exported).collect()
    assert plain(row, "ref_number", "quantity", "customer", "payment_date") == [
        "MayDefRev1", 0.75, "Web Unfulfilled", D(2024, 5, 31)]
    assert finance.deferred_revenue(ledger, exported.selectExpr("* except (exported_quantity)", "1.0 exported_quantity")).isEmpty()


def test_a_recorded_export_is_not_due_again(spark, ledger):
    exports = VersionedTable(spark, new_table_path(spark, "exports-test"))
    exports.commit(spark.sql("select date'2024-05-31' payment_date, 'A' item, '56 Ecommerce' class_code, "
                             "cast(0.25 as decimal(18,5)) exported_quantity, timestamp'2024-06-01' exported_at"))
    posted = []
    for hour in (1, 2):
        due = finance.deferred_revenue(ledger, finance.export_ledger_totals(exports.read()))
        posted.append([float(r["quantity"]) for r in due.collect()])
        record_exported(exports, due, dt.datetime(2024, 7, 1, hour, tzinfo=dt.timezone.utc))
    assert posted == [[0.75], []]
    assert exports.read().count() == 2


def test_leaderboard_lists_everyone_with_a_signup(spark):
    march, august = dt.datetime(2025, 3, 2, 12), dt.datetime(2024, 8, 1, 12)
    sold = spark.createDataFrame([("Ana", march, 10000, 500), ("Ana", august, 5000, 0), (None, march, 7, 7)],
                                 "associate_name string, paid_at timestamp, subtotal long, tip_total long")
    items = spark.createDataFrame([("Ana", march, "Wine", 3), ("Ana", august, "Wine", 2), ("Ana", march, "Tasting", 9)],
                                  "associate_name string, paid_at timestamp, item_type string, quantity int")
    members = spark.createDataFrame([("Bo", D(2025, 3, 5), D(2025, 3, 9)), ("Cy", AS_OF, None)],
                                    "associate_name string, signup_date date, cancel_date date")
    columns = ["revenue", "tips", "aov", "bottles", "club_signups"]
    columns += [f"{c}_fytd" for c in columns]
    found = {r["name"]: plain(r, *columns) for r in staff.associate_leaderboard(sold, items, members, AS_OF).collect()}
    assert found == {
        "Ana": [100, 5, 100, 3, 0, 150, 5, 75, 5, 0],
        "Bo": [0] * 10,
        "Cy": [0, 0, 0, 0, 1, 0, 0, 0, 0, 1],
    }


def test_depletion_counts_wine_from_the_first_of_thirty_days(spark):
    variants = spark.createDataFrame([("v1", "p1", "S1"), ("v2", "p2", "S2")], "variant_id string, product_id string, sku string")
    variants = variants.selectExpr("*", "'Wine' product_type", "'Red' wine_type", "'Syrah' varietal", "2021 vintage")
    products = spark.createDataFrame(
        [("p1", "Syrah", "Available", None, dt.datetime(2024, 1, 1)), ("p2", "Next", "Draft", None, dt.datetime(2025, 4, 1))],
        "product_id string, title string, web_status string, admin_status string, created_at timestamp",
    ).selectExpr("*", "created_at updated_at")
    lines = spark.createDataFrame(
        [("o1", "Wine", "Web", D(2025, 2, 13), 30), ("o2", "Wine", "Club", D(2025, 3, 1), 6),
         ("o3", "Wine", "Web", D(2025, 2, 12), 1), ("o4", "Tasting", "Web", D(2025, 3, 1), 100)],
        "order_id string, item_type string, channel string, paid_date date, quantity int").selectExpr("*", "'S1' sku")
    columns = ["club_bottles_sold", "cumulative_bottles_sold", "total_orders", "recent_bottles_sold_30d",
               "days_since_release", "daily_depletion_rate_30d", "daily_depletion_rate_since_release"]
    found = {r["sku"]: plain(r, *columns) for r in staff.vintage_depletion(variants, products, lines, AS_OF).collect()}
    assert found == {"S1": [6, 31, 2, 30, 31, 1, 1], "S2": [0] * 7}
