"""Products bought together and monthly demand per wine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarbook.session import materialize

# Months that a forecast covers.
HORIZON = 6


# --------------------------------------------------------------------------- baskets

def products_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance they do.

    A basket holds the different products of a paid order; it is as short as the order.
    """
    lines = items.filter("paid_at is not null and product_id is not null and quantity > 0")
    baskets = materialize(lines.groupBy("order_id").agg(F.collect_set("product_id").alias("products")))
    total = F.lit(baskets.count()).cast("double")
    sold = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("orders"))
    pairs = (
        baskets.select(F.explode("products").alias("product_a"), "products")
        .select("product_a", F.explode(F.filter("products", lambda p: p > F.col("product_a"))).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_both"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(sold.withColumnsRenamed({"product": f"product_{side}", "orders": f"orders_{side}"}), f"product_{side}")
    both, a, b = (F.col(f"orders_{n}").cast("double") for n in ("both", "a", "b"))
    return pairs.select(
        "product_a", "product_b", "orders_both", "orders_a", "orders_b",
        (both / a).alias("share_a"), (both / b).alias("share_b"), (both * total / (a * b)).alias("lift"),
    )


# --------------------------------------------------------------------------- demand per wine

def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def _forecasts(cut: int, step: int) -> dict[str, Column]:
    """Forecasts of month ``cut + step`` from the months before ``cut``; ``m<n>`` has the bottles of month n."""
    def total(first: int, last: int) -> Column:
        return sum((F.col(f"m{m}") for m in range(first, last)), F.lit(0))

    same_month = F.col(f"m{cut + step - 12}")
    year, quarter = total(cut - 12, cut) / 12, total(cut - 3, cut) / 3
    growth = F.coalesce(F.try_divide(total(cut - 6, cut), total(cut - 18, cut - 12)), F.lit(1.0))
    growth = F.greatest(F.lit(0.0), F.least(growth, F.lit(3.0)))
    return {
        "last year": same_month.cast("double"),
        "yearly level": year,
        "latest level": quarter,
        "last year with growth": same_month * growth,
        "last year and level": (same_month + year) / 2,
        "two years": (same_month + F.col(f"m{cut + step - 24}")) / 2,
    }


def wine_demand_forecast(items: DataFrame, first: dt.date) -> DataFrame:
    """Bottles per wine for the six months from ``first``, a month's first day.

    Each wine takes the one of six simple forecasts that had the smallest absolute error over the last
    six months, made there from the months before them; on a tie last year's months are
    repeated. So its error there is never above that of repeating last year. As those
    months pick the forecast, its error in later months can be larger than the one shown.
    Wines sold in the two years before ``first`` are forecast.
    """
    cut = first.year * 12 + first.month
    back, start = cut - HORIZON, cut - HORIZON - 24
    month = _month_number(F.col("paid_at"))
    sold = items.filter("item_type = 'Wine' and quantity > 0 and product_id is not null").filter(month.between(start, cut - 1))
    months = sold.groupBy("product_id").agg(
        *[F.sum(F.when(month == m, F.col("quantity")).otherwise(0)).cast("bigint").alias(f"m{m}") for m in range(start, cut)]
    )
    months = months.filter(sum((F.col(f"m{m}") for m in range(cut - 24, cut)), F.lit(0)) > 0)
    tried = [_forecasts(back, step) for step in range(HORIZON)]
    ahead = [_forecasts(cut, step) for step in range(HORIZON)]
    options = []
    for place, name in enumerate(tried[0]):
        error = sum((F.abs(F.col(f"m{back + step}") - tried[step][name]) for step in range(HORIZON)), F.lit(0.0))
        values = F.array(*[forecast[name].cast("double") for forecast in ahead])
        options.append(F.struct(error.alias("error"), F.lit(place).alias("place"), values.alias("values")))
    last_year = F.array(*[F.col(f"m{cut + step - 12}") for step in range(HORIZON)])
    options = F.array(*options)
    return months.select(
        "product_id", options[0]["error"].alias("baseline_error"), F.array_min(options).alias("best"), last_year.alias("last_year")
    ).select("*", F.posexplode("best.values").alias("step", "forecast")).select(
        "product_id",
        F.add_months(F.lit(first), F.col("step")).alias("month"),
        "forecast",
        F.get("last_year", F.col("step")).alias("last_year"),
        "baseline_error",
        F.col("best.error").alias("backtest_error"),
    )
