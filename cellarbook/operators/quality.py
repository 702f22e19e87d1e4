"""Data tests and feed validation.

Each check returns the offending rows; an empty result passes. Checks are
plain filters and grouped counts, so they run as one scan per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.functions.documents import is_json_object
from cellarbook.functions.text import valid_id


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(df: DataFrame, table: str, column: str) -> DataFrame:
    """Rows of ``table`` where ``column`` is NULL, each as JSON text."""
    row = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return df.filter(F.col(column).isNull()).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), row.alias("row_json")
    )


def check_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-null values of ``column`` occurring more than once, with their count."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "occurrences")
    )


def check_unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Combinations of ``columns`` occurring more than once; NULLs group together."""
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, table: str, column: str, accepted: list[str]) -> DataFrame:
    """Rows whose ``column`` is outside ``accepted`` (exact match); NULL passes."""
    return df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*accepted)).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value")
    )


def source_tests(tables: dict[str, DataFrame], attribution: DataFrame) -> DataFrame:
    """Unique and non-null ids of the raw tables, and the attribution lookup's keys.

    One row per test: ``<table>.<column>.<kind>``, failures and passed.
    """
    parts = []
    for name, df in tables.items():
        parts.append(_test_counts(df, name, "id", unique=True))
    parts.append(_test_counts(attribution, "experience_attribution", "experience", unique=True))
    parts.append(_test_counts(attribution, "experience_attribution", "attribution", unique=False))
    return _union(parts).select("test_name", "failures", (F.col("failures") == 0).alias("passed"))


def _test_counts(df: DataFrame, table: str, column: str, unique: bool) -> DataFrame:
    """Failures of the not-null (and unique) tests of one column, from one aggregate."""
    per_value = df.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    row = per_value.agg(
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count_if(F.col("v").isNotNull() & (F.col("n") > 1)).alias("repeated"),
    )
    tests = [F.struct(F.lit(f"{table}.{column}.not_null").alias("test_name"), F.col("nulls").alias("failures"))]
    if unique:
        tests.append(F.struct(F.lit(f"{table}.{column}.unique").alias("test_name"), F.col("repeated").alias("failures")))
    return row.select(F.explode(F.array(*tests)).alias("t")).select(
        "t.test_name", F.col("t.failures").cast("bigint").alias("failures")
    )


def quarantine(feed: DataFrame, name: str, commerce: bool) -> DataFrame:
    """Rows of one landed feed with an unusable id or a document that is not a JSON object."""
    bad_id = ~F.coalesce(valid_id(F.col("id")), F.lit(False))
    reason = F.when(bad_id, F.lit("bad_id")).when(~is_json_object(F.col("data")), F.lit("bad_json"))
    return feed.select(
        F.lit(name).alias("feed"),
        "id",
        (F.col("fetched_at") if commerce else F.lit(None).cast("timestamp")).alias("fetched_at"),
        (F.lit(None).cast("string") if commerce else F.col("file_name")).alias("file_name"),
        F.col("position" if commerce else "file_pos").cast("int").alias("position"),
        reason.alias("reason"),
        "data",
    ).filter(F.col("reason").isNotNull())


def quarantine_feeds(feeds: dict[str, tuple[DataFrame, bool]]) -> DataFrame:
    """Quarantined rows of every feed, one output row per offending input row."""
    return _union([quarantine(df, name, commerce) for name, (df, commerce) in feeds.items()])


def duplicate_report(feed: DataFrame, name: str) -> DataFrame:
    """Row, id and exact-repeat counts of one landed feed.

    Ids are first counted per value, so the report needs one aggregate over
    the ids and one over whole rows; neither gathers a key's rows in one task.
    """
    per_id = feed.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    ids = per_id.agg(
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if(F.col("n") > 1).alias("ids_repeated"),
    )
    rows = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("n")).agg(
        F.sum("n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    # Both sides are single-row aggregates; they meet on a constant key.
    one = F.lit(1).alias("_one")
    return rows.select("*", one).join(ids.select("*", one), "_one").select(
        F.lit(name).alias("feed"),
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.col("distinct_ids").cast("bigint"),
        (F.coalesce(F.col("total_rows"), F.lit(0)) - F.col("distinct_ids")).cast("bigint").alias("duplicate_rows"),
        F.col("ids_repeated").cast("bigint"),
        (F.coalesce(F.col("total_rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("exact_repeats"),
    )


def without_repeated_ids(raw: DataFrame) -> DataFrame:
    """One row per id, the one loaded last, and how many other rows the id had.

    Ties on load time go to the greatest position, then the greatest text. A
    NULL id counts as one id.
    """
    last = F.max(F.struct("fetched_at", "position", "data")).alias("last")
    removed = (F.count(F.lit(1)) - 1).alias("removed")
    return raw.groupBy("id").agg(last, removed).select("id", "last.*", "removed")


def duplicate_reports(feeds: dict[str, DataFrame]) -> DataFrame:
    return _union([duplicate_report(df, name) for name, df in feeds.items()])
