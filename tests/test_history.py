"""Restated sales, profile spans and rolling buyers against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from cellarbook.operators import history, staging
from cellarbook.plans import upkeep
from cellarbook.plans.warehouse import Warehouse
from cellarbook.session import new_table_path

FEED = "id string, fetched_at timestamp, run_id bigint, position int, data string"
T0 = dt.datetime(2024, 1, 1, 10)


def feed(spark, *rows):
    """Rows of ``(order, hour, position, paid day, cents)``; the documents are made up."""
    docs = [
        (i, T0 + dt.timedelta(hours=h), h, p, f'{{"orderPaidDate":{day and chr(34) + day + "T20:00:00Z" + chr(34) or "null"},"subTotal":{cents}}}')
        for i, h, p, day, cents in rows
    ]
    return spark.createDataFrame(docs, FEED)


def test_each_load_explains_its_days(spark):
    root = new_table_path(spark, "sales-test")
    day1, day2 = "2024-01-01", "2024-01-02"
    first = feed(spark, ("a", 1, 0, day1, 1000), ("b", 1, 0, day1, 500), ("c", 1, 0, None, 700), ("a", 2, 0, day1, 1000), ("a", 3, 0, day2, 1200))
    edits = feed(spark, ("b", 4, 0, day1, 300), ("b", 4, 0, day1, 300), ("c", 5, 0, day2, 700), ("a", 5, 0, None, 1200), (None, 5, 0, day1, 1))
    nothing = first.limit(0)
    for part in ([first, nothing], [nothing, edits], [first, edits]):
        upkeep.load_sales(spark, root, part, "America/Los_Angeles")
    found = {
        ((r.loaded_at - T0).seconds // 3600, str(r.sales_date)): (r.orders_changed, float(r.change_amount), float(r.total_after))
        for r in spark.read.parquet(f"{root}/restatements").collect()
    }
    assert found == {
        (1, day1): (2, 15.0, 15.0),
        (3, day1): (1, -10.0, 5.0),
        (3, day2): (1, 12.0, 12.0),
        (4, day1): (1, -2.0, 3.0),
        (5, day2): (2, -5.0, 7.0),
    }


def test_changes_add_up_to_the_final_versions(spark, data_dir):
    folder = str(data_dir / "odd")
    w = Warehouse(spark, folder)
    both = w.table("order_feed").unionByName(w.table("order_edit_feed"))
    final = staging.stage_orders(staging.current_orders(both)).filter("paid_at is not null")
    expected = {r[0]: r[1] / 100 for r in final.groupBy(F.to_date("paid_at")).agg(F.sum("subtotal")).collect()}
    restated = upkeep.revenue_restatements(spark, folder).groupBy("sales_date").agg(F.sum("change_amount")).collect()
    assert {r[0]: float(r[1]) for r in restated if r[1]} == {k: v for k, v in expected.items() if v}


def test_profile_spans(spark):
    names = [("a", "X"), ("a", "X"), ("a", "Y"), ("a", "X"), ("b", None), ("b", None), ("b", "Z")]
    rows = [(i, name, T0 + dt.timedelta(hours=h)) for h, (i, name) in enumerate(names)]
    versions = spark.createDataFrame(rows, "customer_id string, first_name string, load_ts timestamp")
    versions = versions.select("*", *[F.lit(None).cast("string").alias(c) for c in history.PROFILE[1:]])

    def hour(t):
        return None if t is None else (t - T0).seconds // 3600

    found = sorted((r.customer_id, r.version, r.first_name, hour(r.valid_from), hour(r.valid_to)) for r in history.profile_spans(versions).collect())
    assert found == [("a", 1, "X", 0, 2), ("a", 2, "Y", 2, 3), ("a", 3, "X", 3, None), ("b", 1, None, 4, 6), ("b", 2, "Z", 6, None)]


def test_open_spans_equal_current_customers(spark, data_dir):
    folder = str(data_dir / "odd")
    current = Warehouse(spark, folder).customers.select("customer_id", *history.PROFILE)
    spans = upkeep.customer_profile_history(spark, folder).filter("valid_to is null").select("customer_id", *history.PROFILE)
    assert spans.exceptAll(current).count() == current.exceptAll(spans).count() == 0


def test_rolling_buyers_equal_distinct_counts(spark, data_dir):
    fact = Warehouse(spark, str(data_dir / "sf0.001")).fct_order.select("customer_id", "order_date_key", "channel")
    fact = fact.unionByName(fact.limit(5).withColumn("channel", F.lit(None).cast("string"))).persist()
    first, last = dt.date(2024, 5, 1), dt.date(2024, 6, 15)
    bought = defaultdict(set)
    for r in fact.collect():
        if r.customer_id is not None and r.order_date_key is not None:
            bought[None].add((r.order_date_key, r.customer_id))
            if r.channel is not None:
                bought[r.channel].add((r.order_date_key, r.customer_id))
    expected = {}
    for channel, rows in bought.items():
        for i in range((last - first).days + 1):
            day = first + dt.timedelta(days=i)
            expected[day, channel] = tuple(len({c for d, c in rows if 0 <= (day - d).days < w}) for w in (1, 28, 90, 365))
    found = history.rolling_buyers(fact, first, last).collect()
    assert {(r.activity_date, r.channel): tuple(r)[2:] for r in found} == expected
    assert len(found) == len(expected)
