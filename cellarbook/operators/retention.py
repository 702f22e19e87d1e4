"""How long club members stay, and who is likely to leave next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Upper ends in days of the bands of membership age and of days since the last order.
AGE_BANDS = (90, 180, 365, 730)
ORDER_BANDS = (30, 90, 180, 365)
# Members that a group's parent group counts for in the group's own rate.
PRIOR_MEMBERS = 20
# Groups of the model, each a part of the one before.
CELLS = ("club_id", "order_band", "age_band")


def counted_memberships(memberships: DataFrame) -> DataFrame:
    """Memberships that are active on at least one day."""
    s, c = F.col("signup_date"), F.col("cancel_date")
    return memberships.filter(s.isNotNull() & ~(F.col("status").eqNullSafe("Cancelled") & c.isNull()) & (c.isNull() | (c > s)))


# --------------------------------------------------------------------------- cohorts

def club_retention_cohorts(memberships: DataFrame, as_of: dt.date) -> DataFrame:
    """Share of each signup month's members still active after each further month.

    A month is listed once all members of the cohort have had the time. Members are first
    counted by the month in which they left; running sums over those counts do the rest.
    """
    signup, cancel = F.col("signup_date"), F.col("cancel_date")
    months = (F.year(cancel) - F.year(signup)) * 12 + F.month(cancel) - F.month(signup)
    left = F.when(F.add_months(signup, months) < cancel, months + 1).otherwise(months)
    leavers = counted_memberships(memberships).groupBy(
        F.trunc(signup, "month").alias("cohort_month"), left.alias("months_since_signup")
    ).agg(F.count("*").alias("left"))
    cohorts = leavers.groupBy("cohort_month").agg(F.sum("left").alias("members"))
    possible = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.months_between(F.lit(as_of), "cohort_month")).cast("int")))
    spine = cohorts.select("*", F.explode(possible).alias("months_since_signup")).filter(
        F.add_months(F.last_day("cohort_month"), F.col("months_since_signup")) <= F.lit(as_of)
    )
    so_far = Window.partitionBy("cohort_month").orderBy("months_since_signup")
    gone = F.sum(F.coalesce("left", F.lit(0))).over(so_far)
    active = spine.join(leavers, ["cohort_month", "months_since_signup"], "left").withColumn("active", F.col("members") - gone)
    share = F.col("active").cast("decimal(18,0)") / F.col("members").cast("decimal(18,0)")
    return active.select(
        "cohort_month", "months_since_signup", "members", "active", F.round(share, 4).cast("decimal(5,4)").alias("retention")
    )


# --------------------------------------------------------------------------- cancellations

def _band(days: Column, ends: tuple[int, ...]) -> Column:
    """Number of the band that holds ``days``; NULL stays NULL."""
    return F.when(days.isNotNull(), sum((F.when(days > end, 1).otherwise(0) for end in ends), F.lit(0)))


def member_days(memberships: DataFrame, orders: DataFrame, days: list[dt.date]) -> DataFrame:
    """A row for each membership and each of ``days`` on which it was active, as known on that day.

    Of a customer's orders only the last before each of the days counts, so the list joined
    to a membership is no longer than ``days``.
    """
    dates = F.array(*[F.lit(day) for day in sorted(days)])
    paid = F.to_date("paid_at")
    next_day = F.get(F.filter(dates, lambda d: d >= paid), F.lit(0))
    last = orders.filter("customer_id is not null").groupBy("customer_id", next_day.alias("day")).agg(F.max(paid).alias("paid"))
    last = last.filter("day is not null").groupBy("customer_id").agg(F.collect_list("paid").alias("orders"))
    active = F.filter(dates, lambda d: (d >= F.col("signup_date")) & (F.col("cancel_date").isNull() | (d < F.col("cancel_date"))))
    rows = counted_memberships(memberships).join(last, "customer_id", "left").select("*", F.explode(active).alias("day"))
    last_order = F.array_max(F.filter("orders", lambda d: d <= F.col("day")))
    return rows.select(
        "membership_id", "customer_id", "club_id", "day", "cancel_date",
        _band(F.date_diff("day", last_order), ORDER_BANDS).alias("order_band"),
        _band(F.date_diff("day", "signup_date"), AGE_BANDS).alias("age_band"),
    )


def cancel_model(rows: DataFrame, within: int = 90) -> DataFrame:
    """Members and cancellations within so many days, in total and per club, time since the last order and age."""
    cancelled = F.count_if(F.col("cancel_date") <= F.date_add("day", within))
    return rows.rollup(*CELLS).agg(
        F.grouping_id().alias("grouping"), F.count("*").alias("members"), cancelled.alias("cancelled")
    )


def cancel_risk(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Chance of cancelling per row of one day, with its rank and the rate over all learning rows.

    Each group's rate is drawn towards that of the group around it, most where it has few
    members. Without learning rows there are no chances.
    """
    total = model.filter(F.col("grouping") == 2 ** len(CELLS) - 1).first()
    base = F.lit(total.cancelled / total.members if total else None).cast("double")
    scored = rows.withColumn("risk", base)
    for depth in range(1, len(CELLS) + 1):
        names = CELLS[:depth]
        cells = model.filter(F.col("grouping") == 2 ** (len(CELLS) - depth) - 1)
        cells = cells.select(*[F.col(c).alias(f"cell_{c}") for c in names], "members", "cancelled")
        same = [F.col(c).eqNullSafe(F.col(f"cell_{c}")) for c in names]
        risk = (F.coalesce("cancelled", F.lit(0)) + F.col("risk") * PRIOR_MEMBERS) / (F.coalesce("members", F.lit(0)) + PRIOR_MEMBERS)
        scored = scored.join(cells, same, "left").select(*rows.columns, risk.alias("risk"))
    # Members of a group share their chance, so ranks follow from one short row per chance.
    chances = scored.filter("risk is not null").groupBy("risk").agg(F.count("*").alias("n"))
    higher = F.sum("n").over(Window.orderBy(F.desc("risk"))) - F.col("n")
    ranks = chances.select("risk", (higher + 1).alias("risk_rank"))
    return scored.join(ranks, "risk", "left").select("membership_id", "customer_id", "risk", "risk_rank", base.alias("base_rate"))
