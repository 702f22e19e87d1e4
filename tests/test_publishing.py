"""Tests decide what becomes current; rejected files leave the others alone."""

from __future__ import annotations

import json

from cellarbook.functions.fiscal import resolve_start_month
from cellarbook.operators.calendar import sales_by_fiscal_month
from cellarbook.plans.publishing import Test, not_null, publish_if_passing
from cellarbook.session import new_table_path
from cellarbook.sources.landing import export_file_log, load_export_folder
from cellarbook.sources.store import VersionedTable


def test_a_table_with_a_repeated_id_stays_as_it_was(spark):
    table = VersionedTable(spark, new_table_path(spark, "publish-test"))
    tests = [*not_null("id"), Test(("id",), "unique"), Test(("id", "kind"), "unique"), Test(("kind",), "accepted_values", ("x", "y"))]

    def publish(*rows):
        found = publish_if_passing(table, spark.createDataFrame(rows, "id int, kind string"), tests)
        return [found[t.name] for t in tests], table.read() and sorted(map(tuple, table.read().collect()))

    assert publish((1, "x"), (1, "z")) == ([0, 1, 0, 1], None)
    assert publish((1, "x"), (2, None)) == ([0, 0, 0, 0], [(1, "x"), (2, None)])
    assert publish((None, "x"), (None, "x"), (3, "y")) == ([2, 0, 1, 0], [(1, "x"), (2, None)])
    assert publish((3, "y")) == ([0, 0, 0, 0], [(3, "y")])


def test_export_files_load_or_are_kept_as_rejects(spark, tmp_path):
    # Made-up files, some of them deliberately broken.
    texts = {
        "a-1.json": '[{"id": 1}, {"id": 2}]', "a-2.json": ' {"id": 3}\n', "a-3.json": '[{"id": 4}, {"id": ]', "a-4.json": "42",
        "a-5.json": "\n", "a-6.json": "[]", "a-7.json": '{"id": 5}, {"id": 6}', "a-8.json": '"text"', "a-9.json": "[1] rest",
    }
    (tmp_path / "in").mkdir()
    for name, text in texts.items():
        (tmp_path / "in" / name).write_text(text)
    load_export_folder(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    log = {r.file_name[2]: (r.reason, r.records) for r in export_file_log(spark, str(tmp_path / "in")).collect()}
    assert log == {
        "1": (None, 2), "2": (None, 1), "3": ("not_json", 0), "4": ("not_records", 0), "5": ("not_json", 0), "6": (None, 0),
        "7": ("not_json", 0), "8": ("not_records", 0), "9": ("not_json", 0),
    }
    records = spark.read.parquet(str(tmp_path / "out" / "records")).collect()
    assert sorted((r.file_name, r.record_index, json.loads(r.data)) for r in records) == [
        ("a-1.json", 0, {"id": 1}), ("a-1.json", 1, {"id": 2}), ("a-2.json", 0, {"id": 3})]
    assert spark.read.parquet(str(tmp_path / "out" / "rejected")).count() == 6


def test_fiscal_start_comes_from_the_lowest_id(spark):
    def config(*rows):
        return spark.createDataFrame(rows, "id int, fiscal_start_month int")

    assert [resolve_start_month(c) for c in (None, config(), config((2, 4), (1, None)), config((9, 1), (5, 10)))] == [7, 7, 7, 10]
    facts = spark.sql("select date'2024-10-05' order_date_key, 10.5 subtotal union all select date'2024-09-30', 1.0 union all select null, 9.0")
    found = sorted((str(r.month_start), r.fiscal_year_name, r.fiscal_month, r.fiscal_quarter, float(r.subtotal))
                   for r in sales_by_fiscal_month(facts, config((5, 10))).collect())
    assert found == [("2024-09-01", "FY2024", 12, 4, 1.0), ("2024-10-01", "FY2025", 1, 1, 10.5)]
