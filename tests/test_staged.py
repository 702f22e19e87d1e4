"""Kept documents and staged tables: loads merge usable rows and change nothing else."""

from __future__ import annotations

import datetime as dt

from cellarbook.operators import staging
from cellarbook.plans import staged, upkeep
from cellarbook.plans.warehouse import Warehouse
from cellarbook.session import new_table_path

FEED = "id string, fetched_at timestamp, run_id bigint, position int, data string"
T0 = dt.datetime(2024, 1, 1, 10)


def order(total, *items):
    """A made-up order document."""
    lines = ",".join(f'{{"id":"{i}","quantity":1}}' for i in items)
    return f'{{"total":{total},"updatedAt":"2024-01-01T00:00:00Z","items":[{lines}]}}'


def test_truncated_refetch_keeps_the_staged_version(spark):
    root = new_table_path(spark, "staged-test")

    def load(*rows):
        feed = spark.createDataFrame([(i, T0 + dt.timedelta(hours=h), h, 0, d) for i, h, d in rows], FEED)
        counts = staged.load_and_count(spark, root, "order_feed", feed)
        tables = staged.restage(spark, root, "order_feed")
        totals = {r.order_id: r.total for r in tables["orders"].collect()}
        items = sorted((r.order_id, r.order_item_id) for r in tables["order_items"].collect())
        return tuple(counts), totals, items

    first = load(("a", 1, order(10, "x", "y")), ("b", 1, order(20, "z")), (None, 1, order(5)))
    assert first == ((2, 0, 2), {"a": 10, "b": 20}, [("a", "x"), ("a", "y"), ("b", "z")])
    # The refetch of b is cut off, a lost an item, and c arrives late with an older version behind it.
    again = [("b", 2, order(99)[:-5]), ("a", 2, order(11, "y")), ("c", 3, order(30)), ("c", 2, order(31, "w"))]
    second = load(*again)
    assert second == ((1, 1, 3), {"a": 11, "b": 20, "c": 30}, [("a", "y"), ("b", "z")])
    state = staged.documents(spark, root, "order_feed").state().folders
    assert load(*again)[1:] == second[1:]
    assert staged.documents(spark, root, "order_feed").state().folders == state
    assert load(("a", 0, order(1, "old")))[1:] == second[1:]
    assert spark.read.parquet(f"{root}/quarantine").count() == 3


def test_log_adds_up_and_tables_equal_a_full_staging(spark, data_dir, monkeypatch):
    roots = []
    monkeypatch.setattr(upkeep, "new_table_path", lambda s, name: roots.append(new_table_path(s, name)) or roots[-1])
    folder = str(data_dir / "odd")
    log = upkeep.refresh_run_log(spark, folder).collect()
    w = Warehouse(spark, folder)
    for feed, name, full in (("order_feed", "orders", w.orders), ("customer_feed", "customers", w.customers)):
        rows = sorted((r for r in log if r.feed == feed), key=lambda r: r.load_year)
        assert [r.staged_ids for r in rows] == [sum(x.new_ids for x in rows[: i + 1]) for i in range(len(rows))]
        assert sum(r.rows_read for r in rows) == w.table(feed).count()
        kept = staged.restage(spark, roots[0], feed)[name]
        assert kept.exceptAll(full).count() == full.exceptAll(kept).count() == 0
    segments = spark.read.parquet(f"{roots[0]}/customer_segmentation/v*").select("customer_id")
    assert 0 < segments.count() == segments.join(w.customers, "customer_id", "left_semi").count()


def test_staged_orders_parse_no_items(spark, data_dir):
    w = Warehouse(spark, str(data_dir / "sf0.001"))
    plan = w.fct_order._jdf.queryExecution().optimizedPlan().toString()
    assert "items" not in plan and "promotions" not in plan
    whole = staging.stage_orders(w.current_orders, w.tz)
    assert w.orders.exceptAll(whole).count() == whole.exceptAll(w.orders).count() == 0
