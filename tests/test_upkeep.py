"""Persistent tables: snapshots, postings, repairs, merges and lookup files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellarbook.operators import customers, incremental, quality, staging, star
from cellarbook.operators.current import current_before, with_next_load
from cellarbook.plans import upkeep
from cellarbook.plans.warehouse import Warehouse
from cellarbook.session import materialize, new_table_path
from cellarbook.sources.lookups import read_lookup
from cellarbook.sources.store import VersionedTable
from cellarbook.sources.tables import spread_rows

FEED = "id string, fetched_at timestamp, run_id bigint, position int, data string"
T0 = dt.datetime(2024, 1, 1, 10)
HOUR = dt.timedelta(hours=1)


def test_one_odd_field_keeps_the_rest_of_the_document(spark):
    # Documents are made up; each has one field of another type or is no lone object.
    texts = [
        '{"channel":"Web","metaData":[]}', '{"channel":"Web","salesAssociate":"x","items":{"id":"1"}}',
        ' {"channel":"Web"}\n', '{"channel":"Web"} rest', '{"channel":"Web"}{}', '[{"channel":"Web"}]', '{"channel":', "", None,
    ]
    feed = spark.createDataFrame([(f"o{i}", T0, 1, i, t) for i, t in enumerate(texts)], FEED)
    current = staging.current_orders(feed).select("id", "doc.channel").collect()
    assert sorted(map(tuple, current)) == [("o0", "Web"), ("o1", "Web"), ("o2", "Web")]
    rejected = quality.quarantine(feed, "order_feed", True)
    assert {r["id"] for r in rejected.collect()} == {f"o{i}" for i in range(3, 9)}


def test_an_item_counts_once_for_the_order_updated_last(spark):
    early, late = T0, T0 + HOUR
    rows = [("a", "o1", late, 1, 10), ("a", "o2", early, 2, 10), ("b", "o1", late, 3, 10), ("b", "o3", None, 4, 10),
            ("c", "o1", early, 5, 10), ("c", "o2", early, 6, 10), (None, "o1", early, 7, 10), (None, "o2", late, 8, 10)]
    lines = spark.createDataFrame(
        rows, "order_item_id string, order_id string, order_updated_at timestamp, quantity int, price int")
    kept = {r["order_item_id"]: r["quantity"] for r in star.one_line_per_item(lines).collect()}
    assert kept == {"a": 1, "b": 4, "c": 6, None: 8}


def test_marts_and_fact_add_up_to_the_same_wine_quantity(spark, data_dir):
    w = Warehouse(spark, str(data_dir / "odd"))
    wine = w.order_lines.filter("item_type = 'Wine' and customer_id is not null and paid_date is not null")
    fact = w.fct_order_item.join(wine.select("order_item_id"), "order_item_id", "left_semi")
    metrics = w.purchase_metrics(dt.date(2025, 3, 15))
    assert fact.agg(F.sum("quantity")).first()[0] == metrics.agg(F.sum("lifetime_units")).first()[0]


def test_repair_keeps_the_row_loaded_last(spark):
    rows = [("a", T0, 1, 5, "x"), ("a", T0 + HOUR, 2, 0, "y"), ("a", T0 + HOUR, 2, 0, "z"), ("b", T0, 1, 1, None),
            (None, T0, 1, 2, "n"), (None, T0, 1, 3, "m")]
    raw = spark.createDataFrame(rows, FEED)
    table = VersionedTable(spark, new_table_path(spark, "repair-test"))
    repaired = upkeep.repair_table(raw, table)
    assert {(r["id"], r["data"], r["removed"]) for r in repaired.collect()} == {("a", "z", 2), ("b", None, 0), (None, "m", 1)}
    again = VersionedTable(spark, new_table_path(spark, "repair-test"))
    assert upkeep.repair_table(table.read(), again).agg(F.sum("removed")).first()[0] == 0
    assert not again.exists()


@pytest.mark.parametrize("setting, columns, rows", [
    ("sync_all_columns", ["id", "b", "c"], {("1", "B", None), ("2", "B2", 7), ("3", "B3", 8)}),
    ("append_new_columns", ["id", "a", "b", "c"], {("1", "A", "B", None), ("2", "A", "B2", 7), ("3", None, "B3", 8)}),
    ("ignore", ["id", "a", "b"], {("1", "A", "B"), ("2", "A", "B2"), ("3", None, "B3")}),
])
def test_merge_under_changed_columns(spark, setting, columns, rows):
    stored = spark.createDataFrame([("1", "A", "B"), ("2", "A", "B")], "id string, a string, b string")
    batch = spark.createDataFrame([("2", "B2", 7), ("3", "B3", 8)], "id string, b string, c int")
    merged = incremental.upsert_changed(stored, batch, ["id"], setting)
    assert merged.columns == columns
    assert set(map(tuple, merged.collect())) == rows


def test_posting_the_export_twice_adds_nothing(spark, data_dir):
    w = Warehouse(spark, str(data_dir / "sf0.01"))
    ledger = new_table_path(spark, "ledger-test")
    w.table("export_ledger").write.parquet(ledger)
    before = w.table("export_ledger").count()
    now = dt.datetime(2025, 3, 15, tzinfo=dt.timezone.utc)
    posted = upkeep.post_deferred_revenue(w.ledger_lines, ledger, now).count()
    assert posted > 0
    assert upkeep.post_deferred_revenue(w.ledger_lines, ledger, now + dt.timedelta(hours=1)).count() == 0
    assert spark.read.parquet(ledger).count() == before + posted


def test_edited_orders_equal_a_full_staging(spark, data_dir):
    folder = str(data_dir / "odd")
    w = Warehouse(spark, folder)
    both = w.table("order_feed").unionByName(w.table("order_edit_feed"))
    columns = ["order_id", "order_item_id", "sku", "quantity", "price", "paid_at"]
    full = staging.stage_order_items(staging.current_orders(both)).select(*columns)
    refreshed = upkeep.stage_order_item_refresh_removal(spark, folder)
    assert refreshed.filter("rebuilt").count() > 0
    assert refreshed.select(*columns).exceptAll(full).count() == 0
    assert full.exceptAll(refreshed.select(*columns)).count() == 0


def test_previous_stage_comes_from_the_month_before_only(spark):
    jan, feb, apr = dt.date(2025, 1, 31), dt.date(2025, 2, 28), dt.date(2025, 4, 30)
    rows = [(jan, "a", "New"), (feb, "a", "Growth"), (apr, "a", "Loyal"), (jan, "b", "New"), (feb, "b", "New")]
    history = spark.createDataFrame(rows, "snapshot_date date, customer_id string, lifecycle_stage string")
    for c in ("value_tier", "frequency_tier", "club_engagement"):
        history = history.withColumn(c, F.lit("None"))
    moves = customers.segment_moves(history).select("snapshot_date", "customer_id", "previous_stage", "stage_changed")
    assert set(map(tuple, moves.collect())) == {
        (jan, "a", None, False), (feb, "a", "New", True), (apr, "a", None, False),
        (jan, "b", None, False), (feb, "b", "New", False)}
    assert upkeep.month_ends(jan, 13)[1::11] == [feb, dt.date(2026, 1, 31)]


def test_lookup_file_keeps_text_as_written(spark, tmp_path):
    path = tmp_path / "codes.csv"
    path.write_bytes('\ufeffcode,name,n\r\n00501," a ""b"", c ",1\r\n é ,"two\nlines",\r\n,x,3\r\n'.encode())
    schema = T.StructType.fromDDL("code string, name string, n int")
    rows = read_lookup(spark, str(path), schema).collect()
    assert set(map(tuple, rows)) == {("00501", ' a "b", c ', 1), (" é ", "two\nlines", None), (None, "x", 3)}


def test_documents_before_a_moment_are_read_in_place(spark):
    rows = [("a", 10, "old"), ("a", 20, "new"), ("b", 15, "only"), ("c", 30, "late"), ("a", None, "undated")]
    versions = spark.createDataFrame(rows, "id string, load_ts int, doc string")
    versions = materialize(with_next_load(versions))
    assert versions.inputFiles()
    for moment, expected in ((10, []), (20, ["old", "only"]), (21, ["new", "only"]), (99, ["late", "new", "only"])):
        found = current_before(versions, F.lit(moment))
        assert sorted(r.doc for r in found.collect()) == expected
        assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()


def test_spread_rows_keeps_every_row(spark):
    rows = [("a", "{}"), ("a", "{}"), (None, None), ("", "[1"), ("b", None)]
    feed = spark.createDataFrame(rows, "id string, data string").coalesce(1)
    assert sorted(map(repr, spread_rows(feed).collect())) == sorted(map(repr, feed.collect()))
