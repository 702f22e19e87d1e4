"""Calendar dimension: one row per day with calendar, ISO and fiscal fields."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.functions import fiscal


def day_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "date_day") -> DataFrame:
    """One row per day in ``[start, end]``, generated in parallel from a range."""
    days = (end - start).days + 1
    return spark.range(max(days, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(name)
    )


def calendar(spark: SparkSession, start: dt.date, end: dt.date, s: int) -> DataFrame:
    """Calendar with fiscal attributes and period bounds for start month ``s``.

    Month and weekday names are blank-padded to nine characters and
    ``fiscal_year_end`` is the fiscal year number plus one; both match the
    reports that consume this dimension.
    """
    d = F.col("date_day")
    fy_start = fiscal.fiscal_year_start(d, s)
    return day_spine(spark, start, end).select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.dayofweek(d) - 1).alias("day_of_week"),
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("weekday_name"),
        F.weekofyear(d).alias("iso_week"),
        F.expr("extract(YEAROFWEEK FROM date_day)").alias("iso_year"),
        fiscal.fiscal_year(d, s).alias("fiscal_year"),
        (fiscal.fiscal_year(d, s) + 1).alias("fiscal_year_end"),
        F.concat(F.lit("FY"), fiscal.fiscal_year(d, s).cast("string")).alias("fiscal_year_name"),
        fiscal.fiscal_month(d, s).alias("fiscal_month"),
        fiscal.fiscal_quarter(d, s).alias("fiscal_quarter"),
        fy_start.alias("fiscal_year_start"),
        fiscal.fiscal_year_end(d, s).alias("fiscal_year_end_boundary"),
        fiscal.fiscal_quarter_start(d, s).alias("fiscal_quarter_start"),
        F.date_format(d, "yyyy-MM").alias("month_ym"),
        F.trunc(d, "month").alias("month_start"),
        F.last_day(d).alias("month_end"),
        F.trunc(d, "quarter").alias("quarter_start"),
        F.date_sub(F.add_months(F.trunc(d, "quarter"), 3), 1).alias("quarter_end"),
        F.trunc(d, "year").alias("year_start"),
        F.date_sub(F.add_months(F.trunc(d, "year"), 12), 1).alias("year_end"),
    )


def sales_by_fiscal_month(order_fact: DataFrame, config: DataFrame | None) -> DataFrame:
    """Orders and subtotals per calendar month, with its place in the fiscal year that ``config`` sets.

    ``config`` is the table ``(id, fiscal_start_month)``; see
    :func:`cellarbook.functions.fiscal.resolve_start_month`.
    """
    start = fiscal.resolve_start_month(config)
    month = F.trunc("order_date_key", "month").alias("month_start")
    totals = order_fact.filter("order_date_key is not null").groupBy(month).agg(
        F.count("*").alias("orders"), F.sum("subtotal").cast("decimal(18,2)").alias("subtotal")
    )
    return fiscal.with_fiscal_periods(totals, "month_start", start).select(
        F.lit(start).alias("start_month"), "month_start", F.col("fiscal_year").cast("int"), "fiscal_year_name",
        F.col("fiscal_month").cast("int"), F.col("fiscal_quarter").cast("int"), "orders", "subtotal",
    )
