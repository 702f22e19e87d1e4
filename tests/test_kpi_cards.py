"""Dashboard cards on a few made-up rows with known results."""

from __future__ import annotations

import datetime as dt

import pytest

from cellarbook.operators import kpi, quality

D = dt.date
AS_OF = D(2025, 3, 15)  # a Saturday; the fiscal year began on 1 July 2024

# Day and amount: today, this week, this month, this fiscal year, too late, and the same a year before.
SALES = [
    (AS_OF, 50), (D(2025, 3, 10), 8), (D(2025, 3, 9), 4), (D(2024, 7, 1), 2), (D(2025, 3, 16), 1000), (D(2024, 6, 30), 1000),
    (D(2024, 3, 15), 40), (D(2024, 3, 10), 5), (D(2024, 3, 9), 3), (D(2023, 7, 1), 2), (D(2023, 6, 30), 1000), (None, 1000),
]
PERIODS = ("today", "wtd", "mtd", "fytd")
CARD = {"value": [50, 58, 62, 64], "prior": [40, 45, 48, 50], "pct": [25, 28.89, 29.17, 28]}


def check_card(card):
    (row,) = card.collect()
    for kind, expected in CARD.items():
        assert [float(row[f"{period}_{kind}"]) for period in PERIODS] == expected
    return row


def test_bottles_count_wine_products_only(spark):
    rows = [("wine", *sale) for sale in SALES] + [("cheese", AS_OF, 7), (None, AS_OF, 7), ("unknown", AS_OF, 7)]
    lines = spark.createDataFrame(rows, "product_id string, paid_date date, quantity int")
    products = spark.createDataFrame([("wine", "Wine"), ("cheese", "Food"), (None, "Wine")], "product_id string, product_type string")
    check_card(kpi.bottles_sold_kpis(lines, products, AS_OF))


def test_wine_and_tasting_cards_split_orders_by_vendor(spark):
    for card, vendor, other in ((kpi.wine_revenue_kpis, None, "Tock"), (kpi.tasting_fee_kpis, "Tock", None)):
        rows = [(vendor, *sale) for sale in SALES] + [(other, AS_OF, 7), ("Other", AS_OF, 7)]
        orders = spark.createDataFrame(rows, "external_order_vendor string, order_date_key date, subtotal int")
        assert check_card(card(orders, AS_OF))["today_orders"] == 1


@pytest.fixture(scope="module")
def revenue(spark):
    """Shop sales without a vendor, two club orders and a paid club visit."""
    sales = [(D(2025, 3, 1), 100), (AS_OF, 50), (D(2025, 3, 20), 7), (D(2024, 3, 20), 40), (D(2024, 7, 2), 30), (D(2023, 7, 9), 20)]
    rows = [("POS", *sale) for sale in sales] + [("Club", D(2024, 10, 1), 200), ("Club", D(2023, 12, 31), 160)]
    empty = [None] * 5
    orders = spark.createDataFrame(
        [(str(n), day, channel, *empty, amount, 0, 1, 1) for n, (channel, day, amount) in enumerate(rows)],
        "order_id string, paid_date date, channel string, vendor string, lounge string, event string, "
        "specific string, realization string, subtotal int, shipping int, wine_qty long, item_qty long")
    visits = spark.createDataFrame(
        [(D(2025, 5, 1), "Tasting Room", 2, 60)], "visit_date date, attribution string, party_size int, final_total int")
    return orders, visits


def numbers(row, name):
    return [None if row[c] is None else float(row[c]) for c in (name, f"{name.removesuffix('_actual')}_prior", f"{name.removesuffix('_actual')}_variance")]


def test_fiscal_year_counts_booked_visits_and_stops_last_year_at_the_day(revenue):
    (row,) = kpi.revenue_fy_kpis(*revenue, AS_OF).collect()
    assert numbers(row, "tasting_room_wine_actual") == [187, 20, 167]
    assert numbers(row, "tasting_room_fees_actual") == [60, 0, 60]
    assert numbers(row, "wine_club_actual") == [200, 160, 40]
    assert float(row["wine_club_variance_pct"]) == 25 and row["tasting_room_fees_variance_pct"] is None
    assert (row["current_fiscal_year"], row["previous_fiscal_year"]) == (2025, 2024)


def test_months_compare_with_whole_months(revenue):
    (row,) = kpi.revenue_monthly_kpis(*revenue, AS_OF).collect()
    assert row["current_fiscal_month"] == 9
    found = {m: (float(row[f"tasting_room_wine_{m}"]), float(row[f"tasting_room_wine_{m}_prior"])) for m in ("month_to_date", *kpi.MONTH_ABBR)}
    assert {m: v for m, v in found.items() if any(v)} == {"month_to_date": (150, 40), "mar": (157, 40), "jul": (30, 20)}


def test_quarters(revenue):
    (row,) = kpi.revenue_quarterly_kpis(*revenue, AS_OF).collect()
    found = {
        (stream, q): (float(row[f"{stream}_q{q}"]), float(row[f"{stream}_q{q}_prior"]))
        for stream in ("tasting_room_wine", "tasting_room_fees", "wine_club") for q in range(1, 5)
    }
    assert {k: v for k, v in found.items() if any(v)} == {
        ("tasting_room_wine", 1): (30, 20), ("tasting_room_wine", 3): (157, 40), ("tasting_room_fees", 4): (60, 0), ("wine_club", 2): (200, 160),
    }


def test_required_and_unique_columns(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), (None, 4), ("b", 5)], "id string, n int")
    found = quality.check_not_null(rows, "orders", "id").collect()
    assert sorted(tuple(r) for r in found) == [("orders", "id", '{"id":null,"n":3}'), ("orders", "id", '{"id":null,"n":4}')]
    assert [tuple(r) for r in quality.check_unique(rows, "orders", "id").collect()] == [("orders", "id", "a", 2)]
