"""Revenue attribution and the daily series built on it.

Revenue streams are rules: a predicate over an order or a reservation, the date
the revenue lands on and the amount. :func:`attribute_revenue` evaluates every
rule of a rule set on each row in one pass and explodes the matches, so one
order can feed several streams; the daily tables then pivot the streams with a
single aggregate instead of one scan per measure.

Two rule sets exist. ``lenient`` feeds the daily revenue table: tasting-room
wine also accepts ``'false'``/``'0'`` flags and excludes orders with a
realisation date, and event revenue lands on its realisation date. ``strict``
feeds the chart and the fiscal KPI cards: tasting-room wine needs both event
flags NULL, and every order lands on its paid date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellarbook.config import DEFAULT_SETTINGS, Settings
from cellarbook.functions import fiscal
from cellarbook.functions.documents import cents_or_zero
from cellarbook.functions.text import slug
from cellarbook.functions.time import local_wall_clock
from cellarbook.operators.calendar import calendar, day_spine
from cellarbook.operators.star import MONEY, to_currency

AMOUNT = "decimal(20,4)"

# Attribution values of the reservation lookup, in report order.
ATTRIBUTIONS = ("Tasting Room", "Club", "Event", "No Pay")


# --------------------------------------------------------------------------- inputs


def _line_qty(item: Column) -> Column:
    return F.coalesce(item["quantity"].try_cast("int"), F.lit(0))


def _money(c: Column) -> Column:
    return c.cast(MONEY)


def _count(c: Column) -> Column:
    return c.cast("bigint")


def _zero(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def order_revenue_base(current_orders: DataFrame, tz: str = DEFAULT_SETTINGS.business_tz) -> DataFrame:
    """Per current order: the fields revenue rules read, in currency.

    ``wine_qty`` and ``item_qty`` sum the quantities of the order's own line
    items (wine lines only, and all lines), read from the nested array so the
    daily series needs no join between orders and lines.
    """
    d = F.col("doc")
    paid = F.to_date(local_wall_clock(d["orderPaidDate"], tz))
    meta = d["metaData"]
    items = d["items"]
    return current_orders.select(
        F.col("id").alias("order_id"),
        d["customerId"].alias("customer_id"),
        paid.alias("paid_date"),
        d["channel"].alias("channel"),
        d["externalOrderVendor"].alias("vendor"),
        meta["tasting-lounge"].alias("lounge"),
        meta["event-fee-or-wine"].alias("event"),
        meta["event-specific-sale"].alias("specific"),
        meta["event-revenue-relization-date"].alias("realization"),
        to_currency(cents_or_zero(d["subTotal"])).alias("subtotal"),
        to_currency(cents_or_zero(d["shipTotal"])).alias("shipping"),
        F.coalesce(
            F.aggregate(
                F.filter(items, lambda it: it["type"] == "Wine"), F.lit(0).cast("bigint"),
                lambda a, it: a + _line_qty(it),
            ),
            F.lit(0).cast("bigint"),
        ).alias("wine_qty"),
        F.coalesce(
            F.aggregate(items, F.lit(0).cast("bigint"), lambda a, it: a + _line_qty(it)), F.lit(0).cast("bigint")
        ).alias("item_qty"),
    )


# --------------------------------------------------------------------------- rules


def _not_vendor(c: Column) -> Column:
    return c.isNull() | (c != "Tock")


def _not_lounge(c: Column) -> Column:
    return c.isNull() | (c == "false")


def order_rules(rule_set: str) -> list[tuple[str, Column, Column, Column]]:
    """``(stream, predicate, date, amount)`` for the order streams of a rule set."""
    ch, ev, spec = F.col("channel"), F.col("event"), F.col("specific")
    paid = F.col("paid_date")
    tasting_common = (ch == "POS") & _not_vendor(F.col("vendor")) & _not_lounge(F.col("lounge"))
    if rule_set == "lenient":
        wine = (
            tasting_common
            & (ev.isNull() | (ev == "false"))
            & (spec.isNull() | spec.isin("false", "0"))
            & F.col("realization").isNull()
        )
        event_date = F.coalesce(F.col("realization").try_cast("date"), paid)
    elif rule_set == "strict":
        wine = tasting_common & ev.isNull() & spec.isNull()
        event_date = paid
    else:
        raise ValueError(f"unknown rule set {rule_set!r}")
    sub = F.col("subtotal")
    return [
        ("tasting_room_wine", wine, paid, sub),
        ("wine_club_orders", ch == "Club", paid, sub),
        ("ecomm", ch == "Web", paid, sub),
        ("phone", ch == "Inbound", paid, sub),
        ("event_fees_orders", (ev == "Event Fee") & (spec == "true") & _not_vendor(F.col("vendor")), event_date, sub),
        ("event_wine", (ev == "Event Wine") & (spec == "true"), event_date, sub),
        ("shipping", F.lit(True), paid, F.col("shipping")),
    ]


def reservation_rules() -> list[tuple[str, Column, Column, Column]]:
    """Reservation streams: fees by the experience's attribution, on the visit date."""
    a, day, amt = F.col("attribution"), F.col("visit_date"), F.col("final_total")
    return [
        ("tasting_room_fees", a == "Tasting Room", day, amt),
        ("wine_club_fees", a == "Club", day, amt),
        ("event_fees_reservations", a == "Event", day, amt),
    ]


def _explode_rules(df: DataFrame, rules: list[tuple[str, Column, Column, Column]]) -> DataFrame:
    matches = F.array_compact(
        F.array(
            *[
                F.when(pred, F.struct(date.alias("d"), F.lit(name).alias("k"), amt.cast(AMOUNT).alias("v")))
                for name, pred, date, amt in rules
            ]
        )
    )
    return df.select(F.explode(matches).alias("m")).select(
        F.col("m.d").alias("revenue_date"), F.col("m.k").alias("stream"), F.col("m.v").alias("amount")
    )


def revenue_events(orders: DataFrame, reservations: DataFrame, rule_set: str) -> DataFrame:
    """Un-aggregated ``(revenue_date, stream, amount)`` rows of a rule set."""
    return _explode_rules(orders, order_rules(rule_set)).unionByName(
        _explode_rules(reservations, reservation_rules())
    ).filter(F.col("revenue_date").isNotNull())


def attribute_revenue(
    orders: DataFrame, reservations: DataFrame, rule_sets: tuple[str, ...] = ("strict", "lenient")
) -> DataFrame:
    """Revenue per rule set, day and stream.

    ``orders`` is :func:`order_revenue_base`; ``reservations`` is the
    reservation fact. Amounts are summed per ``(rule_set, revenue_date,
    stream)``; the aggregation is partial before the shuffle, so a busy day
    does not gather its raw rows in one task.
    """
    parts = [
        revenue_events(orders, reservations, rs).withColumn("rule_set", F.lit(rs)) for rs in rule_sets
    ]
    events = parts[0]
    for p in parts[1:]:
        events = events.unionByName(p)
    return events.groupBy("rule_set", "revenue_date", "stream").agg(
        F.sum("amount").cast(MONEY).alias("amount")
    )


# --------------------------------------------------------------------------- membership series


def membership_flow_daily(memberships: DataFrame) -> DataFrame:
    """Signups, cancellations and net change per date that has either."""
    ev = memberships.select(
        F.explode(
            F.array(
                F.struct(F.col("signup_date").alias("d"), F.lit(1).alias("s"), F.lit(0).alias("c")),
                F.struct(F.col("cancel_date").alias("d"), F.lit(0).alias("s"), F.lit(1).alias("c")),
            )
        ).alias("e")
    ).filter(F.col("e.d").isNotNull())
    return (
        ev.groupBy(F.col("e.d").alias("flow_date"))
        .agg(F.sum("e.s").cast("bigint").alias("signups"), F.sum("e.c").cast("bigint").alias("cancellations"))
        .withColumn("net_change", F.col("signups") - F.col("cancellations"))
    )


def active_members_daily(
    spark: SparkSession, memberships: DataFrame, start: dt.date, as_of: dt.date
) -> DataFrame:
    """Active memberships on each day of ``[start, as_of]``.

    Active on d means ``signup_date <= d < cancel_date`` (no cancel date: still
    active), except that a ``Cancelled`` membership without a cancel date never
    counts. Instead of joining every day to every membership, each membership
    emits +1 on its (clamped) signup and -1 on its cancel date, and a running
    sum over the day spine gives the count; the spine is one row per day.
    """
    s, c = F.col("signup_date"), F.col("cancel_date")
    valid = memberships.filter(
        s.isNotNull()
        & ~(F.col("status").eqNullSafe("Cancelled") & c.isNull())
        & (c.isNull() | (c > s))
    )
    lo = F.lit(start)
    ev = valid.select(
        F.explode(
            F.array(
                F.struct(F.greatest(s, lo).alias("d"), F.lit(1).alias("x")),
                F.struct(F.when(c.isNotNull(), F.greatest(c, lo)).alias("d"), F.lit(-1).alias("x")),
            )
        ).alias("e")
    ).filter(F.col("e.d").isNotNull() & (F.col("e.d") <= F.lit(as_of)))
    per_day = ev.groupBy(F.col("e.d").alias("activity_date")).agg(F.sum("e.x").alias("delta"))
    spine = day_spine(spark, start, as_of, "activity_date")
    running = Window.orderBy("activity_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spine.join(per_day, "activity_date", "left")
        .select(
            "activity_date",
            F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(running).cast("bigint").alias("active_members"),
        )
    )


# --------------------------------------------------------------------------- daily tables


MEASURES = [
    "tasting_room_wine_revenue",
    "tasting_room_fees_revenue",
    "tasting_room_total_revenue",
    "wine_club_orders_revenue",
    "wine_club_fees_revenue",
    "wine_club_total_revenue",
    "ecomm_revenue",
    "phone_revenue",
    "event_fees_orders_revenue",
    "event_fees_reservations_revenue",
    "event_fees_total_revenue",
    "event_wine_revenue",
    "shipping_revenue",
    "total_daily_revenue",
    "total_reservations",
    "total_visitors",
    "avg_party_size",
    "tasting_room_guests",
    "event_guests",
    "avg_tasting_fee_per_guest",
    "tasting_room_orders_per_guest_pct",
    "total_9l_sold",
    "total_active_club_membership",
    "new_member_acquisition",
    "existing_member_attrition",
    "club_population_net_gain_loss",
    "club_conversion_per_taster_pct",
    "total_orders",
    "average_order_value",
    "tasting_room_orders",
    "tasting_room_bottles_sold",
]

STREAMS = [
    "tasting_room_wine",
    "tasting_room_fees",
    "wine_club_orders",
    "wine_club_fees",
    "ecomm",
    "phone",
    "event_fees_orders",
    "event_fees_reservations",
    "event_wine",
    "shipping",
]


def _order_counters(orders: DataFrame) -> list[tuple[str, Column, Column, Column]]:
    """Order and bottle counters of the daily table, dated by paid date.

    The tasting-room order test reads ``(POS and not vendor and not lounge and
    event NULL) or (event = 'false' and specific NULL)``; for bottles only the
    first branch is limited to wine lines.
    """
    ch, ev, spec = F.col("channel"), F.col("event"), F.col("specific")
    first = (ch == "POS") & _not_vendor(F.col("vendor")) & _not_lounge(F.col("lounge")) & ev.isNull()
    second = (ev == "false") & spec.isNull()
    plain = (
        F.col("vendor").isNull()
        & (F.col("subtotal") > 0)
        & F.col("lounge").isNull()
        & ev.isNull()
        & spec.isNull()
    )
    paid = F.col("paid_date")
    bottles = F.when(first, F.col("wine_qty")).otherwise(F.col("item_qty"))
    return [
        ("n_tasting_orders", first | second, paid, F.lit(1)),
        ("tasting_bottles", first | second, paid, bottles),
        ("n_plain_orders", plain, paid, F.lit(1)),
        ("plain_subtotal", plain, paid, F.col("subtotal")),
        ("wine_qty", F.lit(True), paid, F.col("wine_qty")),
    ]


def _reservation_counters() -> list[tuple[str, Column, Column, Column]]:
    a, day, p = F.col("attribution"), F.col("visit_date"), F.col("party_size")
    return [
        ("n_reservations", F.lit(True), day, F.lit(1)),
        ("party_sum", p.isNotNull(), day, p),
        ("party_n", p.isNotNull(), day, F.lit(1)),
        ("tasting_guests", a == "Tasting Room", day, p),
        ("event_guests", a == "Event", day, p),
        ("fee_sum", F.col("final_total").isNotNull(), day, F.col("final_total")),
    ]


def _membership_counters() -> list[tuple[str, Column, Column, Column]]:
    return [
        ("signups", F.lit(True), F.col("signup_date"), F.lit(1)),
        ("cancellations", F.lit(True), F.col("cancel_date"), F.lit(1)),
    ]


def _ratio(num: Column, den: Column, scale: int = 4) -> Column:
    return F.when(den > 0, F.round(num.cast("decimal(24,6)") / den.cast("decimal(24,6)"), scale)).otherwise(
        F.lit(0)
    )


def daily_revenue(
    spark: SparkSession,
    orders: DataFrame,
    reservations: DataFrame,
    memberships: DataFrame,
    as_of: dt.date,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Gap-free daily table from the history floor to ``as_of``.

    Eight calendar columns and 31 measures: revenue per stream (lenient rule
    set), visitors and guests, wine volume, club flow and active members, and
    order counts. Every input is turned into ``(date, key, value)`` rows and
    pivoted by one aggregate; days without activity read 0.
    """
    start = settings.history_floor
    s = settings.fiscal_start_month
    long = (
        revenue_events(orders, reservations, "lenient")
        .select(F.col("revenue_date").alias("d"), F.col("stream").alias("k"), F.col("amount").alias("v"))
        .unionByName(_explode_rules(orders, _order_counters(orders)).toDF("d", "k", "v"))
        .unionByName(_explode_rules(reservations, _reservation_counters()).toDF("d", "k", "v"))
        .unionByName(_explode_rules(memberships, _membership_counters()).toDF("d", "k", "v"))
        .filter(F.col("d").between(F.lit(start), F.lit(as_of)))
    )
    keys = STREAMS + [k for k, *_ in _order_counters(orders) + _reservation_counters() + _membership_counters()]
    wide = long.groupBy(F.col("d").alias("date_day")).pivot("k", keys).agg(F.sum("v"))

    cal = calendar(spark, start, as_of, s)
    as_of_fy = fiscal.fiscal_year(F.lit(as_of), s)
    spine = cal.select(
        "date_day",
        "fiscal_year",
        "fiscal_year_name",
        "fiscal_month",
        "fiscal_quarter",
        "month_name",
        "weekday_name",
        F.when(F.col("fiscal_year") == as_of_fy, F.lit("Current"))
        .when(F.col("fiscal_year") == as_of_fy - 1, F.lit("Previous"))
        .otherwise(F.lit("Other"))
        .alias("fiscal_year_period"),
    )
    active = active_members_daily(spark, memberships, start, as_of).withColumnRenamed(
        "activity_date", "date_day"
    )
    joined = spine.join(wide, "date_day", "left").join(active, "date_day", "left")
    z = {k: F.coalesce(F.col(k), F.lit(0)) for k in keys}
    money, count = _money, _count
    total = sum((z[k] for k in STREAMS), F.lit(0))
    out = joined.select(
        "date_day",
        "fiscal_year",
        "fiscal_year_name",
        "fiscal_month",
        "fiscal_quarter",
        "month_name",
        "weekday_name",
        "fiscal_year_period",
        money(z["tasting_room_wine"]).alias("tasting_room_wine_revenue"),
        money(z["tasting_room_fees"]).alias("tasting_room_fees_revenue"),
        money(z["tasting_room_wine"] + z["tasting_room_fees"]).alias("tasting_room_total_revenue"),
        money(z["wine_club_orders"]).alias("wine_club_orders_revenue"),
        money(z["wine_club_fees"]).alias("wine_club_fees_revenue"),
        money(z["wine_club_orders"] + z["wine_club_fees"]).alias("wine_club_total_revenue"),
        money(z["ecomm"]).alias("ecomm_revenue"),
        money(z["phone"]).alias("phone_revenue"),
        money(z["event_fees_orders"]).alias("event_fees_orders_revenue"),
        money(z["event_fees_reservations"]).alias("event_fees_reservations_revenue"),
        money(z["event_fees_orders"] + z["event_fees_reservations"]).alias("event_fees_total_revenue"),
        money(z["event_wine"]).alias("event_wine_revenue"),
        money(z["shipping"]).alias("shipping_revenue"),
        money(total).alias("total_daily_revenue"),
        count(z["n_reservations"]).alias("total_reservations"),
        count(z["party_sum"]).alias("total_visitors"),
        _ratio(z["party_sum"], z["party_n"]).alias("avg_party_size"),
        count(z["tasting_guests"]).alias("tasting_room_guests"),
        count(z["event_guests"]).alias("event_guests"),
        _ratio(z["fee_sum"], z["party_sum"]).alias("avg_tasting_fee_per_guest"),
        _ratio(z["n_tasting_orders"] * 100, z["tasting_guests"]).alias("tasting_room_orders_per_guest_pct"),
        F.round(z["wine_qty"].cast("decimal(24,6)") / 12, 4).alias("total_9l_sold"),
        F.coalesce(F.col("active_members"), F.lit(0)).cast("bigint").alias("total_active_club_membership"),
        count(z["signups"]).alias("new_member_acquisition"),
        count(z["cancellations"]).alias("existing_member_attrition"),
        count(z["signups"] - z["cancellations"]).alias("club_population_net_gain_loss"),
        _ratio(z["tasting_guests"] * 100, z["signups"]).alias("club_conversion_per_taster_pct"),
        count(z["n_plain_orders"]).alias("total_orders"),
        _ratio(z["plain_subtotal"], z["n_plain_orders"]).alias("average_order_value"),
        count(z["n_tasting_orders"]).alias("tasting_room_orders"),
        count(z["tasting_bottles"]).alias("tasting_room_bottles_sold"),
    )
    return out


CHART_MEASURES = MEASURES[:14]


def daily_revenue_chart(
    spark: SparkSession,
    orders: DataFrame,
    reservations: DataFrame,
    as_of: dt.date,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Zero-filled daily chart of the fourteen revenue measures over two years.

    Uses the strict rule set: tasting-room wine needs both event flags NULL and
    every order lands on its paid date.
    """
    start = _years_back(as_of, 2)
    s = settings.fiscal_start_month
    ev = revenue_events(orders, reservations, "strict").filter(
        F.col("revenue_date").between(F.lit(start), F.lit(as_of))
    )
    wide = ev.groupBy(F.col("revenue_date").alias("date_day")).pivot("stream", STREAMS).agg(F.sum("amount"))
    cal = calendar(spark, start, as_of, s)
    as_of_fy = fiscal.fiscal_year(F.lit(as_of), s)
    j = cal.join(wide, "date_day", "left")
    z = {k: F.coalesce(F.col(k), F.lit(0)) for k in STREAMS}
    money = _money
    return j.select(
        "date_day",
        "fiscal_year",
        "fiscal_year_name",
        "fiscal_month",
        "fiscal_quarter",
        "month_name",
        "weekday_name",
        F.when(F.col("fiscal_year") == as_of_fy, F.lit("Current"))
        .when(F.col("fiscal_year") == as_of_fy - 1, F.lit("Previous"))
        .otherwise(F.lit("Other"))
        .alias("fiscal_year_period"),
        money(z["tasting_room_wine"]).alias("tasting_room_wine_revenue"),
        money(z["tasting_room_fees"]).alias("tasting_room_fees_revenue"),
        money(z["tasting_room_wine"] + z["tasting_room_fees"]).alias("tasting_room_total_revenue"),
        money(z["wine_club_orders"]).alias("wine_club_orders_revenue"),
        money(z["wine_club_fees"]).alias("wine_club_fees_revenue"),
        money(z["wine_club_orders"] + z["wine_club_fees"]).alias("wine_club_total_revenue"),
        money(z["ecomm"]).alias("ecomm_revenue"),
        money(z["phone"]).alias("phone_revenue"),
        money(z["event_fees_orders"]).alias("event_fees_orders_revenue"),
        money(z["event_fees_reservations"]).alias("event_fees_reservations_revenue"),
        money(z["event_fees_orders"] + z["event_fees_reservations"]).alias("event_fees_total_revenue"),
        money(z["event_wine"]).alias("event_wine_revenue"),
        money(z["shipping"]).alias("shipping_revenue"),
        money(sum((z[k] for k in STREAMS), F.lit(0))).alias("total_daily_revenue"),
    )


def order_totals(orders: DataFrame, tz: str) -> DataFrame:
    """The columns of the order fact that daily totals need, straight from current orders."""
    d = F.col("doc")
    return orders.select(
        F.col("id").alias("order_id"),
        F.to_date(local_wall_clock(d["orderPaidDate"], tz)).alias("order_date_key"),
        to_currency(cents_or_zero(d["subTotal"])).alias("subtotal"),
        to_currency(cents_or_zero(d["total"])).alias("order_total"),
    )


def daily_sales(order_fact: DataFrame) -> DataFrame:
    """Per local paid date (unpaid orders form the NULL group): totals and orders.

    ``order_fact`` has one row per order id, so counting rows counts distinct
    orders without the row expansion of an exact distinct count.
    """
    return order_fact.groupBy(F.col("order_date_key").alias("order_date")).agg(
        F.sum("order_total").cast(MONEY).alias("total_sales"),
        F.sum("subtotal").cast(MONEY).alias("total_subtotal"),
        F.count("order_id").alias("order_count"),
    )


def _years_back(d: dt.date, years: int) -> dt.date:
    try:
        return d.replace(year=d.year - years)
    except ValueError:
        return d.replace(year=d.year - years, day=28)


def discover_attributions(reservation_fact: DataFrame) -> list[str]:
    """Attribution values present in the fact, in report order.

    The domain is the handful of categories of the attribution lookup, so the
    distinct values are small enough to bring back as column names.
    """
    found = {r[0] for r in reservation_fact.select("attribution").distinct().collect() if r[0] is not None}
    ordered = [a for a in ATTRIBUTIONS if a in found] + sorted(found - set(ATTRIBUTIONS))
    slugs = [slug(a) for a in ordered]
    if len(set(slugs)) != len(slugs) or "unattributed" in slugs:
        raise ValueError(f"attribution values collide as column names: {ordered}")
    return ordered


def daily_visitors(
    spark: SparkSession, reservation_fact: DataFrame, as_of: dt.date, attributions: list[str] | None = None
) -> DataFrame:
    """Zero-filled two-year daily visitor and reservation counts, overall and per attribution."""
    if attributions is None:
        attributions = discover_attributions(reservation_fact)
    start = _years_back(as_of, 2)
    f = reservation_fact.filter(F.col("visit_date").between(F.lit(start), F.lit(as_of)))
    p = F.col("party_size")
    aggs = [
        F.count(F.lit(1)).alias("reservations"),
        F.sum(p).alias("visitors"),
        F.sum(p).alias("_psum"),
        F.count(p).alias("_pn"),
        F.max(p).alias("max_party"),
        F.min(p).alias("min_party"),
    ]
    cats = [(a, slug(a), F.col("attribution") == a) for a in attributions]
    cats.append((None, "unattributed", F.col("attribution").isNull()))
    for _, sl, cond in cats:
        aggs.append(F.sum(F.when(cond, p)).alias(f"visitors_{sl}"))
        aggs.append(F.count(F.when(cond, F.lit(1))).alias(f"reservations_{sl}"))
    daily = f.groupBy("visit_date").agg(*aggs)
    spine = day_spine(spark, start, as_of, "visit_date")
    j = spine.join(daily, "visit_date", "left")
    z = _zero
    cols = [
        "visit_date",
        z("reservations").cast("bigint").alias("reservations"),
        z("visitors").cast("bigint").alias("visitors"),
        F.when(F.col("_pn") > 0, F.round(F.col("_psum").cast("decimal(20,0)") / F.col("_pn"), 2))
        .cast("decimal(10,2)")
        .alias("avg_party"),
        z("max_party").cast("int").alias("max_party"),
        z("min_party").cast("int").alias("min_party"),
    ]
    for _, sl, _c in cats:
        cols.append(z(f"visitors_{sl}").cast("bigint").alias(f"visitors_{sl}"))
        cols.append(z(f"reservations_{sl}").cast("bigint").alias(f"reservations_{sl}"))
    return j.select(*cols)
