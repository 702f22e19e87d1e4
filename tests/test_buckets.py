"""Bucketed tables: a change rewrites its own buckets only, and followers see every change."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellarbook.session import new_table_path
from cellarbook.sources.buckets import BucketedTable, follow


@pytest.fixture
def table(spark):
    table = BucketedTable(spark, new_table_path(spark, "buckets-test"), buckets=8)
    rows = spark.range(100).select(F.col("id").cast("string"), F.lit(1).alias("v"))
    table.replace(rows, rows)
    return table


def content(table):
    return sorted(map(tuple, table.read().collect()), key=repr)


def test_one_changed_row_rewrites_one_bucket(spark, table):
    before = table.state().folders
    row = spark.createDataFrame([("7", 2)], "id string, v int")
    assert table.replace(row, row) == 1
    after = table.state().folders
    assert sum(before[b] != after[b] for b in before) == 1
    assert content(table) == sorted([(str(i), 2 if i == 7 else 1) for i in range(100)], key=repr)


def test_null_keys_are_replaced_and_keys_without_rows_deleted(spark, table):
    nulls = spark.createDataFrame([(None, 1), (None, 2)], "id string, v int")
    table.replace(nulls, nulls)
    table.replace(nulls, nulls.where("v = 2"))
    table.replace(spark.range(99).select(F.col("id").cast("string")), nulls.limit(0))
    assert content(table) == [("99", 1), (None, 2)]
    table.replace(table.read().select("id"), nulls.limit(0))
    assert table.read() is None


def test_follower_reads_changed_keys_only(spark, table):
    target = BucketedTable(spark, new_table_path(spark, "buckets-test"), key="parent", buckets=4)
    seen = []

    def children(rows):
        seen.append(rows.count())
        return rows.select(F.col("id").alias("parent"), F.explode(F.sequence(F.lit(1), "v")).alias("child"))

    follow(table, target, children)
    for v in (3, 2):
        row = spark.createDataFrame([("5", v)], "id string, v int")
        table.replace(row, row)
    assert follow(table, target, children) == 1
    assert follow(table, target, children) == 0
    assert seen == [100, 1]
    assert target.read().count() == 101
