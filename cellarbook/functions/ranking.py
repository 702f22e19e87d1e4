"""Exact global tiles (``ntile``) without a single-partition window.

``ntile(n) over (order by ...)`` with no partition moves every row into one
task. Here rows are cut into contiguous ranges of the sort key by boundaries
taken from a bounded sample; each range is numbered by its own window, and the
ranges' row counts (one small number per range) give the offset of every range
in the global order. Because a boundary is a full ``(value, key)`` pair, a value
shared by a third of all rows still spreads over many ranges.

Tile sizes follow ``ntile``: with ``n`` rows and ``t`` tiles the first
``n mod t`` tiles hold one extra row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of sort-key ranges; each range is numbered by one window task.
DEFAULT_RANGES = 64
# Rows sampled to choose range boundaries.
SAMPLE_ROWS = 20_000


def _range_boundaries(df: DataFrame, value: str, key: str, ranges: int) -> list[tuple]:
    total = df.count()
    if total == 0:
        return []
    fraction = min(1.0, SAMPLE_ROWS / total)
    sample = df.select(value, key).sample(fraction=fraction, seed=17)
    rows = sorted(
        ((r[0], r[1]) for r in sample.collect()),
        key=lambda t: (t[0] is not None, t[0], t[1]),
    )
    if not rows:
        return []
    step = max(1, len(rows) // ranges)
    return rows[step::step][: ranges - 1]


def _range_id(df: DataFrame, value: str, key: str, bounds: list[tuple]) -> Column:
    """Index of the range holding ``(value, key)``: the number of boundaries below it."""
    vt, kt = df.schema[value].dataType, df.schema[key].dataType
    row = F.struct(F.col(value).alias("v"), F.col(key).alias("k"))
    idx = F.lit(0)
    for v, k in bounds:
        bound = F.struct(F.lit(v).cast(vt).alias("v"), F.lit(k).cast(kt).alias("k"))
        idx = idx + F.when(row > bound, 1).otherwise(0)
    return idx


def exact_ntile(df: DataFrame, value: str, key: str, tiles: int, out: str,
                ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Add ``out`` = ``ntile(tiles)`` over ``value`` ascending, ties by ``key``.

    ``value`` must be non-null (fill defaults first); ``key`` must be unique.
    """
    bounds = _range_boundaries(df, value, key, ranges)
    ranged = df.withColumn("_range", _range_id(df, value, key, bounds))
    counts = ranged.groupBy("_range").count()
    # One row per range: a running sum over them is a handful of rows.
    offsets = counts.select(
        "_range",
        (F.sum("count").over(Window.orderBy("_range")) - F.col("count")).alias("_offset"),
        F.sum("count").over(Window.partitionBy(F.lit(1))).alias("_n"),
    )
    numbered = ranged.withColumn(
        "_rn", F.row_number().over(Window.partitionBy("_range").orderBy(value, key)) - 1
    )
    i = F.col("_offset") + F.col("_rn")
    n = F.col("_n")
    q = F.floor(n / tiles)
    e = n - q * tiles
    big = e * (q + 1)
    tile = F.when(i < big, F.floor(i / (q + 1)) + 1).otherwise(e + F.floor((i - big) / q) + 1)
    return (
        numbered.join(F.broadcast(offsets), "_range")
        .withColumn(out, tile.cast("int"))
        .drop("_range", "_offset", "_n", "_rn")
    )
