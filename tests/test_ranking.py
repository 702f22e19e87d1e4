"""The distributed exact tiling agrees with ``ntile`` over one global window."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cellarbook.functions.ranking import exact_ntile


def _reference_tiles(df, value, key, tiles):
    w = Window.orderBy(F.col(value).asc(), F.col(key).asc())
    return {r["k"]: r["t"] for r in df.select(F.col(key).alias("k"), F.ntile(tiles).over(w).alias("t")).collect()}


def _tiles(df, value, key, tiles, ranges):
    out = exact_ntile(df, value, key, tiles, "t", ranges=ranges)
    return {r[key]: r["t"] for r in out.select(key, "t").collect()}


@pytest.mark.parametrize("n", [1, 2, 4, 5, 7, 13, 200])
@pytest.mark.parametrize("ranges", [1, 3, 16])
def test_matches_ntile_on_distinct_values(spark, n, ranges):
    rnd = random.Random(n * 31 + ranges)
    rows = [(f"c{i:04d}", rnd.randint(0, 10_000)) for i in range(n)]
    df = spark.createDataFrame(rows, "k string, v int")
    assert _tiles(df, "v", "k", 5, ranges) == _reference_tiles(df, "v", "k", 5)


def test_hot_value_spreads_over_ranges_and_keeps_ties_by_key(spark):
    # A third of the rows share one value, as a walk-in customer would.
    rows = [(f"c{i:04d}", 0 if i % 3 == 0 else i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, v int")
    assert _tiles(df, "v", "k", 5, 8) == _reference_tiles(df, "v", "k", 5)


def test_seven_rows_give_larger_tiles_first(spark):
    df = spark.createDataFrame([(f"c{i}", i) for i in range(7)], "k string, v int")
    tiles = _tiles(df, "v", "k", 5, 4)
    assert [tiles[f"c{i}"] for i in range(7)] == [1, 1, 2, 2, 3, 4, 5]


def test_empty_input(spark):
    df = spark.createDataFrame([], "k string, v int")
    assert exact_ntile(df, "v", "k", 5, "t").count() == 0
