"""Timelines, visits, baskets, forecasts, retention and export gaps against plain Python or known results."""

from __future__ import annotations

import calendar
import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellarbook.operators import demand, finance, retention, star, timeline, visits
from cellarbook.plans import insights
from cellarbook.plans.warehouse import Warehouse
from cellarbook.session import new_table_path

D = dt.date
MEMBER = "membership_id string, customer_id string, club_id string, status string, signup_date date, cancel_date date"


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    return Warehouse(spark, str(data_dir / "odd"))


def moved(day, months):
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return D(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


# --------------------------------------------------------------------------- timeline

def test_timeline_numbers_events_of_all_months(odd):
    events = timeline.customer_events(odd.orders, odd.memberships, star.fct_membership_hold(odd.staged_holds)).persist()
    expected, rows = [], defaultdict(list)
    for r in events.collect():
        rows[r.customer_id].append((r.event_date, r.event_type, (r.source_id is not None, r.source_id or ""), r.amount))
    for customer, own in rows.items():
        own.sort(key=lambda e: e[:3])
        for n, event in enumerate(own):
            gap = (event[0] - own[n - 1][0]).days if n else None
            expected.append((customer, n + 1, event[0], event[1], event[2][1], event[3], gap))
    found = [tuple(r) for r in timeline.customer_timeline(events).collect()]
    assert sorted(found, key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])
    assert {r[3] for r in found} == {"order", "club_signup", "club_cancel", "hold_start", "hold_end"}


def test_a_lookup_skips_most_files(spark):
    path = new_table_path(spark, "clustered")
    rows = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("customer_id"), F.col("id").alias("event_number"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stored = timeline.write_clustered(rows, path, ["customer_id", "event_number"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    wanted = rows.filter("event_number = 77").first().customer_id
    groups = []
    for file in stored.inputFiles():
        meta = pq.read_metadata(file.removeprefix("file://"))
        groups += [meta.row_group(i).column(0).statistics for i in range(meta.num_row_groups)]
    assert len(groups) >= 8
    assert sum(g.min <= wanted <= g.max for g in groups) == 1
    assert stored.count() == 20_000


# --------------------------------------------------------------------------- visits

def test_visits_find_customers_by_email_then_name(spark):
    """All names and addresses are made up for the test."""
    day, other = D(2024, 5, 4), D(2024, 5, 5)
    seen = spark.createDataFrame(
        [(1, day, "a", " ANN@x.test ", "No", "One"), (2, day, "a", "new@x.test", "ben", "STRASSE\t"), (3, day, None, None, None, "Two"),
         (4, other, "a", "ann@x.test", None, None), (5, day, "a", " ", " ", " "), (6, None, "a", "ann@x.test", "Ben", "Straße")],
        "reservation_id bigint, visit_date date, attribution string, email string, first_name string, last_name string")
    customers = spark.createDataFrame(
        [("c1", "Ann", "One"), ("c2", "Ben", "Straße"), ("c3", "Ben", "Straße"), ("c4", " ", " "), ("c5", None, "Two")],
        "customer_id string, first_name string, last_name string")
    emails = spark.createDataFrame(
        [("c1", "ann@x.test"), ("c1", "Ann@X.test"), ("c2", "ann@x.test"), ("c4", ""), ("c4", None)], "customer_id string, email string")
    orders = spark.createDataFrame(
        [("o1", "c1", day, "POS", 10), ("o2", "c2", day, "POS", 5), ("o3", "c3", day, "POS", 7), ("o4", "c1", day, "Web", 99),
         ("o5", "c1", other, "POS", 1), ("o6", None, day, "POS", 50), ("o7", "c1", None, "POS", 50)],
        "order_id string, customer_id string, order_date_key date, channel string, subtotal int")
    orders = orders.withColumn("subtotal", F.col("subtotal").cast("decimal(18,2)"))
    found = {r[0]: (*r[3:6], int(r[6])) for r in visits.visit_purchases(seen, customers, emails, orders).collect()}
    assert found == {
        1: ("email", 2, 2, 15), 2: ("name", 2, 2, 12), 3: (None, 0, 0, 0),
        4: ("email", 2, 1, 1), 5: (None, 0, 0, 0), 6: ("email", 2, 0, 0),
    }


# --------------------------------------------------------------------------- baskets and demand

def test_pairs_equal_counted_baskets(odd):
    baskets = defaultdict(set)
    for r in odd.order_items.collect():
        if r.paid_at is not None and r.product_id is not None and r.quantity > 0:
            baskets[r.order_id].add(r.product_id)
    single = Counter(p for b in baskets.values() for p in b)
    both = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    found = demand.products_bought_together(odd.order_items).collect()
    assert {(r.product_a, r.product_b): (r.orders_both, r.orders_a, r.orders_b) for r in found} == {
        (a, b): (n, single[a], single[b]) for (a, b), n in both.items()
    }
    assert len(found) == len(both)
    for r in found:
        assert r.lift == pytest.approx(r.orders_both * len(baskets) / (r.orders_a * r.orders_b))
        assert r.share_a == r.orders_both / r.orders_a


def test_forecast_is_no_worse_than_last_year(spark, odd):
    first = D(2025, 3, 1)
    months = [moved(D(2022, 7, 1), i) for i in range(38)]
    rows = [("steady", m, 12) for m in months] + [("season", m, 30 if m.month == 12 else 2) for m in months]
    rows += [("new", m, 5 + i) for i, m in enumerate(months[24:])] + [("gone", months[2], 9)]
    items = spark.createDataFrame(rows, "product_id string, paid_at date, quantity int").withColumn("item_type", F.lit("Wine"))
    found = demand.wine_demand_forecast(items, first).collect()
    by_product = defaultdict(dict)
    for r in found:
        by_product[r.product_id][r.month] = r
    assert set(by_product) == {"steady", "season", "new"}
    assert all(sorted(own) == [moved(first, i) for i in range(6)] for own in by_product.values())
    assert all(r.forecast == pytest.approx(12) for r in by_product["steady"].values())
    assert {r.baseline_error for r in by_product["season"].values()} == {0.0}
    # 5, 6 in July and August 2024; 7 to 12 bottles in the six months after, none the year before.
    assert {r.baseline_error for r in by_product["new"].values()} == {57.0}
    assert by_product["new"][first].backtest_error == pytest.approx(57 - 6 * 11 / 3)
    real = demand.wine_demand_forecast(odd.order_items, first).collect()
    assert real and all(r.backtest_error <= r.baseline_error and r.forecast >= 0 for r in found + real)


# --------------------------------------------------------------------------- club members

def test_retention_equals_counting_members(spark, odd):
    made = spark.createDataFrame(
        [("a", "c", "k", "Active", D(2024, 1, 31), None), ("b", "c", "k", "Cancelled", D(2024, 1, 31), D(2024, 2, 29)),
         ("c", "c", "k", "Cancelled", D(2024, 1, 31), D(2024, 3, 1)), ("d", "c", "k", "Cancelled", D(2024, 1, 1), None),
         ("e", "c", "k", "Cancelled", D(2024, 1, 5), D(2024, 1, 5)), ("f", None, None, None, None, None)], MEMBER)
    as_of = D(2025, 3, 15)
    for members in (made, odd.memberships):
        cohorts, expected = defaultdict(list), {}
        for r in members.collect():
            s, c = r.signup_date, r.cancel_date
            if s and not (r.status == "Cancelled" and c is None) and (c is None or c > s):
                cohorts[s.replace(day=1)].append((s, c))
        for month, own in cohorts.items():
            last, n = month.replace(day=calendar.monthrange(month.year, month.month)[1]), 0
            while moved(last, n) <= as_of:
                active = sum(c is None or c > moved(s, n) for s, c in own)
                share = (Decimal(active) / len(own)).quantize(Decimal("0.0001"), "ROUND_HALF_UP")
                expected[month, n] = (len(own), active, share)
                n += 1
        found = retention.club_retention_cohorts(members, as_of).collect()
        assert {(r[0], r[1]): tuple(r)[2:] for r in found} == expected
        assert len(found) == len(expected)


def test_member_days_know_only_the_past(spark):
    members = spark.createDataFrame([("m", "c", "k", "Cancelled", D(2024, 1, 1), D(2024, 6, 20)), ("n", None, "k", "Active", D(2024, 5, 15), None)], MEMBER)
    orders = spark.createDataFrame([("c", D(2024, 3, 1)), ("c", D(2024, 5, 14)), ("c", D(2024, 5, 16)), (None, D(2024, 1, 1)), ("c", None)], "customer_id string, paid_at date")
    days = [D(2024, m, 15) for m in range(1, 8)]
    found = {(r.membership_id, r.day.month): (r.order_band, r.age_band) for r in retention.member_days(members, orders, days).collect()}
    assert found == {
        ("m", 1): (None, 0), ("m", 2): (None, 0), ("m", 3): (0, 0), ("m", 4): (1, 1), ("m", 5): (0, 1), ("m", 6): (0, 1),
        ("n", 5): (None, 0), ("n", 6): (None, 0), ("n", 7): (None, 0),
    }


def test_a_club_that_everybody_leaves_ranks_first(spark):
    now, later = D(2024, 1, 15), D(2025, 3, 15)
    schema = "membership_id string, customer_id string, club_id string, day date, cancel_date date, order_band int, age_band int"
    lessons = [(f"m{i}", "c", "leaving" if i < 50 else None if i < 300 else "staying", now, D(2024, 2, 1) if i < 50 else None, i % 5 or None, i % 3) for i in range(1000)]
    model = retention.cancel_model(spark.createDataFrame(lessons, schema))
    members = spark.createDataFrame([(*r[:3], later, None, r[5], r[6]) for r in lessons] + [("x", "c", "leaving", later, None, 4, 4)], schema)
    found = retention.cancel_risk(members, model).collect()
    clubs = {r[0]: r[2] for r in lessons} | {"x": "leaving"}
    leaving = [r.risk for r in found if clubs[r.membership_id] == "leaving"]
    staying = [r.risk for r in found if clubs[r.membership_id] != "leaving"]
    assert min(leaving) > max(staying)
    assert {r.base_rate for r in found} == {0.05}
    assert 0.025 < sum(leaving + staying) / len(found) < 0.1
    assert all(r.risk_rank == 1 + sum(o.risk > r.risk for o in found) for r in found)
    unknown = retention.cancel_risk(members, retention.cancel_model(members.limit(0))).collect()
    assert len(unknown) == 1001 and {tuple(r)[2:] for r in unknown} == {(None, None, None)}


# --------------------------------------------------------------------------- export gaps

def test_gaps_are_the_lines_that_change_no_export(odd):
    """Without the lines of the list every export is the same as with them."""
    gaps = insights.ledger_export_gaps(odd.spark, odd.folder).persist()
    rows = gaps.collect()
    assert len(rows) == len({r.order_item_id for r in rows})
    assert all(r.reason and r.paid_date for r in rows)
    ledger = odd.ledger_lines.persist()
    ids = gaps.select(F.col("order_item_id").alias("gap"))
    rest = ledger.join(ids, F.col("order_item_id").eqNullSafe(F.col("gap")), "left_anti").persist()
    assert rest.count() < ledger.count()
    for export in (finance.sales_receipts, finance.sales_receipts_discounted, finance.unfulfilled_receipts,
                   finance.unfulfilled_receipts_discounted, finance.outstanding_receivables):
        full, less = export(ledger), export(rest)
        assert full.exceptAll(less).count() == less.exceptAll(full).count() == 0


def test_every_sold_line_is_exported_or_listed(odd):
    gaps = insights.ledger_export_gaps(odd.spark, odd.folder)
    sold = odd.order_lines.filter(F.col("item_type").isin(*finance.INVENTORY_TYPES) & F.col("paid_date").isNotNull())
    vendor = sold.filter("external_order_vendor is not null").count()
    assert gaps.filter("reason = 'sold through an external vendor'").count() == vendor
    assert gaps.select("order_item_id").exceptAll(sold.select("order_item_id")).count() == 0
