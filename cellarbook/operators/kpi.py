"""KPI cards, fiscal revenue comparisons and the KPI dashboard.

Every comparison here is "sum a daily measure over a window, and over the
matching window a year earlier". Windows are computed in Python from the
``as_of`` date (see :mod:`cellarbook.functions.periods`), so each job reads its
input once, filtered to the union of its windows, and evaluates all windows in
a single conditional aggregate instead of one scan per number.

Conventions differ by report and are kept as they are defined:

* cards (bottles, wine revenue, tasting fees, club signups): empty sums are 0;
  percent change is ``(v - p) / p * 100`` and NULL unless ``p > 0`` (club net
  change divides by ``|p|`` and is NULL when ``p = 0``);
* fiscal revenue reports: empty sums are 0, same percent rule as the cards;
* the dashboard: empty sums are NULL and percent change is ``(v / p - 1) * 100``,
  NULL when ``p = 0``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarbook.config import DEFAULT_SETTINGS, Settings
from cellarbook.functions import periods as P
from cellarbook.operators.revenue import MEASURES, revenue_events
from cellarbook.operators.star import MONEY

PCT = "decimal(10,2)"
KPI_VALUE = "decimal(28,4)"
MONTH_ABBR = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def _in(d: Column, w: P.Window) -> Column:
    return d.between(F.lit(w.start), F.lit(w.end))


def _sum_in(d: Column, w: P.Window, x: Column) -> Column:
    return F.coalesce(F.sum(F.when(_in(d, w), x)), F.lit(0))


def pct_change(v: Column, p: Column) -> Column:
    """``(v - p) / p * 100`` to 2 places; NULL unless ``p > 0``."""
    ratio = (v - p).cast("decimal(28,6)") / p.cast("decimal(28,6)") * 100
    return F.when(p > 0, F.round(ratio, 2)).cast(PCT)


def pct_change_abs(v: Column, p: Column) -> Column:
    """``(v - p) / |p| * 100`` to 2 places; NULL when ``p = 0``."""
    ratio = (v - p).cast("decimal(28,6)") / F.abs(p).cast("decimal(28,6)") * 100
    return F.when(p != 0, F.round(ratio, 2)).cast(PCT)


def _fiscal_header(as_of: dt.date, s: int) -> list[Column]:
    fy = P.fiscal_year(as_of, s)
    return [
        F.lit(as_of).alias("report_date"),
        F.lit(fy).alias("current_fiscal_year"),
        F.lit(fy - 1).alias("previous_fiscal_year"),
    ]


def to_date_card(
    daily: DataFrame, date_col: str, value_col: str, value_type: str, as_of: dt.date, s: int,
    extra: list[Column] | None = None,
) -> DataFrame:
    """One row: value, prior and percent change for today, WTD, MTD and FYTD.

    ``extra`` aggregates (over the same scoped rows) are computed in the same
    pass and appended as the last columns.
    """
    windows = P.to_date_windows(as_of, s)
    lo = windows["fytd"].shifted_back().start
    d, x = F.col(date_col), F.col(value_col)
    scoped = daily.filter(d.between(F.lit(lo), F.lit(as_of)))
    aggs = []
    for name, w in windows.items():
        aggs.append(_sum_in(d, w, x).cast(value_type).alias(f"{name}_value"))
        aggs.append(_sum_in(d, w.shifted_back(), x).cast(value_type).alias(f"{name}_prior"))
    extra = extra or []
    row = scoped.agg(*aggs, *extra)
    cols = _fiscal_header(as_of, s)
    for name in windows:
        v, p = F.col(f"{name}_value"), F.col(f"{name}_prior")
        cols += [v, p, pct_change(v, p).alias(f"{name}_pct")]
    return row.select(*cols, *[row[c] for c in row.columns[len(aggs):]])


def bottles_sold_kpis(lines: DataFrame, products: DataFrame, as_of: dt.date,
                      settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Wine bottles sold to date against the same periods last year.

    Lines are tied to their product's type (the product catalogue is small and
    is broadcast by the planner when under the threshold).
    """
    wine_products = products.filter(F.col("product_type") == "Wine").select("product_id")
    wine = lines.join(wine_products, "product_id", "left_semi")
    return to_date_card(wine, "paid_date", "quantity", "bigint", as_of, settings.fiscal_start_month)


def _order_card(order_fact: DataFrame, vendor: Column, as_of: dt.date, s: int) -> DataFrame:
    kept = order_fact.filter(vendor)
    today_orders = F.count_if(F.col("order_date_key") == F.lit(as_of)).alias("today_orders")
    return to_date_card(kept, "order_date_key", "subtotal", MONEY, as_of, s, extra=[today_orders])


def wine_revenue_kpis(order_fact: DataFrame, as_of: dt.date, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Order subtotal without an external vendor, to date against last year."""
    return _order_card(order_fact, F.col("external_order_vendor").isNull(), as_of, settings.fiscal_start_month)


def tasting_fee_kpis(order_fact: DataFrame, as_of: dt.date, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Subtotal of orders taken through the reservation vendor, to date against last year."""
    return _order_card(order_fact, F.col("external_order_vendor") == "Tock", as_of, settings.fiscal_start_month)


def club_signup_kpis(flow: DataFrame, as_of: dt.date, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Signups, cancellations and net change to date; net also against last year."""
    windows = P.to_date_windows(as_of, settings.fiscal_start_month)
    d = F.col("flow_date")
    lo = windows["fytd"].shifted_back().start
    scoped = flow.filter(d.between(F.lit(lo), F.lit(as_of)))
    aggs = []
    for name, w in windows.items():
        aggs.append(_sum_in(d, w, F.col("signups")).cast("bigint").alias(f"{name}_signups"))
        aggs.append(_sum_in(d, w, F.col("cancellations")).cast("bigint").alias(f"{name}_cancellations"))
        aggs.append(_sum_in(d, w.shifted_back(), F.col("net_change")).cast("bigint").alias(f"{name}_net_prior"))
    row = scoped.agg(*aggs)
    cols = [F.lit(as_of).alias("report_date")]
    for name in windows:
        net = (F.col(f"{name}_signups") - F.col(f"{name}_cancellations")).cast("bigint")
        prior = F.col(f"{name}_net_prior")
        cols += [
            F.col(f"{name}_signups"),
            F.col(f"{name}_cancellations"),
            net.alias(f"{name}_net"),
            prior,
            pct_change_abs(net, prior).alias(f"{name}_net_pct"),
        ]
    return row.select(*cols)


# --------------------------------------------------------------------------- fiscal revenue reports

# Streams of the fiscal revenue reports under the strict rule set: output
# prefix and the attribution streams it sums.
FY_STREAMS = (
    ("tasting_room_wine", ("tasting_room_wine",)),
    ("tasting_room_fees", ("tasting_room_fees",)),
    ("wine_club", ("wine_club_orders", "wine_club_fees")),
    ("ecomm", ("ecomm",)),
    ("phone", ("phone",)),
    ("event_fees", ("event_fees_orders", "event_fees_reservations")),
    ("event_wine", ("event_wine",)),
    ("shipping", ("shipping",)),
)


def _comparison(prefix: str, actual: Column, prior: Column, suffix: str = "") -> list[Column]:
    a, p = actual.cast(MONEY), prior.cast(MONEY)
    return [
        a.alias(f"{prefix}{suffix}"),
        p.alias(f"{prefix}{suffix}_prior"),
        (a - p).cast(MONEY).alias(f"{prefix}{suffix}_variance"),
        pct_change(a, p).alias(f"{prefix}{suffix}_variance_pct"),
    ]


def _strict_events(orders: DataFrame, reservations: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    return revenue_events(orders, reservations, "strict").filter(
        F.col("revenue_date").between(F.lit(lo), F.lit(hi))
    )


def revenue_fy_kpis(orders: DataFrame, reservations: DataFrame, as_of: dt.date,
                    settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Actual (whole fiscal year) against prior (prior FY start to as_of a year ago) per stream.

    The actual window spans the whole fiscal year, so reservations booked for
    later in the year count; the prior window stops at the same day last year.
    """
    s = settings.fiscal_start_month
    actual = P.Window(P.fiscal_year_start(as_of, s), P.fiscal_year_end(as_of, s))
    prior = P.Window(P.years_back(actual.start), P.years_back(as_of))
    ev = _strict_events(orders, reservations, prior.start, actual.end)
    d, k, v = F.col("revenue_date"), F.col("stream"), F.col("amount")
    aggs = []
    for prefix, streams in FY_STREAMS:
        hit = k.isin(*streams)
        aggs.append(F.coalesce(F.sum(F.when(hit & _in(d, actual), v)), F.lit(0)).alias(f"{prefix}_a"))
        aggs.append(F.coalesce(F.sum(F.when(hit & _in(d, prior), v)), F.lit(0)).alias(f"{prefix}_p"))
    row = ev.agg(*aggs)
    cols = _fiscal_header(as_of, s)
    for prefix, _ in FY_STREAMS:
        a, p = F.col(f"{prefix}_a").cast(MONEY), F.col(f"{prefix}_p").cast(MONEY)
        cols += [
            a.alias(f"{prefix}_actual"),
            p.alias(f"{prefix}_prior"),
            (a - p).cast(MONEY).alias(f"{prefix}_variance"),
            pct_change(a, p).alias(f"{prefix}_variance_pct"),
        ]
    return row.select(*cols)


def revenue_monthly_kpis(orders: DataFrame, reservations: DataFrame, as_of: dt.date,
                         settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Strict tasting-room wine revenue: month to date and each fiscal month, against last year.

    Month to date is compared with the whole same month a year earlier.
    """
    s = settings.fiscal_start_month
    fy_start = P.fiscal_year_start(as_of, s)
    mtd = P.Window(P.month_start(as_of), as_of)
    mtd_prior = P.Window(P.years_back(mtd.start), P.years_back(P.month_end(as_of)))
    months = []
    for i in range(12):
        start = P.add_months(fy_start, i)
        cur = P.Window(start, P.month_end(start))
        months.append((MONTH_ABBR[start.month - 1], cur, cur.shifted_back()))
    ev = _strict_events(orders, reservations, P.years_back(fy_start), P.fiscal_year_end(as_of, s)).filter(
        F.col("stream") == "tasting_room_wine"
    )
    d, v = F.col("revenue_date"), F.col("amount")
    windows = [("month_to_date", mtd, mtd_prior)] + months
    aggs = []
    for name, cur, pri in windows:
        aggs.append(_sum_in(d, cur, v).alias(f"{name}_a"))
        aggs.append(_sum_in(d, pri, v).alias(f"{name}_p"))
    row = ev.agg(*aggs)
    cols = _fiscal_header(as_of, s) + [F.lit(((as_of.month - s) % 12) + 1).alias("current_fiscal_month")]
    for name, _, _ in windows:
        cols += _comparison("tasting_room_wine", F.col(f"{name}_a"), F.col(f"{name}_p"), f"_{name}")
    return row.select(*cols)


def revenue_quarterly_kpis(orders: DataFrame, reservations: DataFrame, as_of: dt.date,
                           settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Strict wine, tasting-room fees and club revenue per whole fiscal quarter, against last year."""
    s = settings.fiscal_start_month
    fy_start = P.fiscal_year_start(as_of, s)
    quarters = []
    for q in range(4):
        start = P.add_months(fy_start, 3 * q)
        cur = P.Window(start, P.add_months(start, 3) - dt.timedelta(days=1))
        quarters.append((f"q{q + 1}", cur, cur.shifted_back()))
    ev = _strict_events(orders, reservations, P.years_back(fy_start), P.fiscal_year_end(as_of, s))
    d, k, v = F.col("revenue_date"), F.col("stream"), F.col("amount")
    groups = [g for g in FY_STREAMS if g[0] in ("tasting_room_wine", "tasting_room_fees", "wine_club")]
    aggs = []
    for prefix, streams in groups:
        for name, cur, pri in quarters:
            hit = k.isin(*streams)
            aggs.append(F.coalesce(F.sum(F.when(hit & _in(d, cur), v)), F.lit(0)).alias(f"{prefix}_{name}_a"))
            aggs.append(F.coalesce(F.sum(F.when(hit & _in(d, pri), v)), F.lit(0)).alias(f"{prefix}_{name}_p"))
    row = ev.agg(*aggs)
    cols = _fiscal_header(as_of, s)
    for prefix, _ in groups:
        for name, _, _ in quarters:
            cols += _comparison(prefix, F.col(f"{prefix}_{name}_a"), F.col(f"{prefix}_{name}_p"), f"_{name}")
    return row.select(*cols)


# --------------------------------------------------------------------------- KPI facts and dashboard


def kpi_daily(daily: DataFrame, kpi_definitions: DataFrame) -> DataFrame:
    """The daily table's 31 measures in long form ``(date_key, kpi_id, entity_id, value)``.

    NULL measures become 0; the single entity is 0. KPI ids come from the
    definitions table, matched on the measure's column name.
    """
    wide = daily.select("date_day", *[F.col(m).cast(KPI_VALUE).alias(m) for m in MEASURES])
    long = wide.unpivot("date_day", list(MEASURES), "kpi_code", "value")
    defs = kpi_definitions.select(F.col("kpi_code"), F.col("kpi_id").cast("int"))
    return long.join(F.broadcast(defs), "kpi_code").select(
        F.col("date_day").alias("date_key"),
        "kpi_id",
        F.lit(0).alias("entity_id"),
        "kpi_code",
        F.coalesce(F.col("value"), F.lit(0)).cast(KPI_VALUE).alias("value"),
    )


DASHBOARD_PERIODS = ("mtd", "qtd", "ytd", "last28")


def as_of_dates(as_of: dt.date, backfill_days: int) -> list[dt.date]:
    """The as-of dates recomputed by one run: ``as_of`` and the ``backfill_days`` before it."""
    return [as_of - dt.timedelta(days=i) for i in range(backfill_days + 1)]


def period_bounds(as_of: dt.date, s: int) -> dict:
    """Running-period starts, fiscal year bounds and their prior-year counterparts."""
    fy_start = P.fiscal_year_start(as_of, s)
    starts = {
        "mtd": P.month_start(as_of),
        "qtd": P.fiscal_quarter_start(as_of, s),
        "ytd": fy_start,
        "last28": as_of - dt.timedelta(days=27),
    }
    b = {"as_of_date": as_of, "fiscal_year": P.fiscal_year(as_of, s)}
    for name, start in starts.items():
        prior_start = P.years_back(start)
        b[f"{name}_start"] = start
        b[f"{name}_prior_start"] = prior_start
        b[f"{name}_prior_end"] = prior_start + (as_of - start)
    b["fy_start"] = fy_start
    b["fy_end"] = P.fiscal_year_end(as_of, s)
    b["prior_fy_start"] = P.years_back(fy_start)
    b["prior_fy_end"] = P.years_back(b["fy_end"])
    return b


def kpi_dashboard(
    facts: DataFrame,
    as_of: dt.date,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Per as-of date, KPI and entity: twenty period values with prior, delta and percent.

    As-of dates are ``as_of`` and the backfill days before it. Facts are read
    for ``[min as-of - lookback, max as-of]`` only; every as-of row reads the
    same facts, so month and quarter columns of an earlier as-of date also see
    days up to the latest one.
    """
    dates = as_of_dates(as_of, settings.dashboard_backfill_days)
    return _period_values(_dated_facts(facts, dates, settings), settings.fiscal_start_month)


def kpi_snapshots(
    facts: DataFrame, first: dt.date, last: dt.date, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Dashboard rows of every as-of date from ``first`` to ``last``, from one pass over the facts.

    Each date sees only facts up to itself and within its own lookback, so a
    snapshot is the same whichever range it is rebuilt in.
    """
    dates = as_of_dates(last, (last - first).days)
    age = F.datediff(F.col("b.as_of_date"), F.col("date_key"))
    known = _dated_facts(facts, dates, settings).filter(age.between(0, settings.dashboard_lookback_days))
    return _period_values(known, settings.fiscal_start_month)


def _dated_facts(facts: DataFrame, dates: list[dt.date], settings: Settings) -> DataFrame:
    """Facts next to the period bounds of each as-of date, a handful of literal rows."""
    s = settings.fiscal_start_month
    scan_start = min(dates) - dt.timedelta(days=settings.dashboard_lookback_days)
    bounds = [period_bounds(d, s) for d in dates]
    bound_structs = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in b.items()]) for b in bounds])
    f = facts.filter(F.col("date_key").between(F.lit(scan_start), F.lit(max(dates))))
    return f.select("kpi_id", "entity_id", "date_key", "value", F.explode(bound_structs).alias("b"))


def _period_values(x: DataFrame, s: int) -> DataFrame:
    """All twenty periods per as-of date, KPI and entity, as one aggregate."""
    d, v, b = F.col("date_key"), F.col("value"), F.col("b")
    aggs = []
    for p in DASHBOARD_PERIODS:
        aggs.append(F.sum(F.when(d.between(b[f"{p}_start"], b["as_of_date"]), v)).alias(f"{p}_value"))
        aggs.append(F.sum(F.when(d.between(b[f"{p}_prior_start"], b[f"{p}_prior_end"]), v)).alias(f"{p}_prior"))
    for m in range(1, 13):
        abbr = MONTH_ABBR[m - 1]
        month = F.month(d) == m
        aggs.append(F.sum(F.when(d.between(b["fy_start"], b["fy_end"]) & month, v)).alias(f"{abbr}_value"))
        aggs.append(F.sum(F.when(d.between(b["prior_fy_start"], b["prior_fy_end"]) & month, v)).alias(f"{abbr}_prior"))
    for q in range(1, 5):
        lo, hi = 3 * (q - 1), 3 * q
        cur = (d >= F.add_months(b["fy_start"], lo)) & (d < F.add_months(b["fy_start"], hi))
        pri = (d >= F.add_months(b["prior_fy_start"], lo)) & (d < F.add_months(b["prior_fy_start"], hi))
        aggs.append(F.sum(F.when(cur, v)).alias(f"q{q}_value"))
        aggs.append(F.sum(F.when(pri, v)).alias(f"q{q}_prior"))
    per = x.groupBy(
        b["as_of_date"].alias("as_of_date"), "kpi_id", "entity_id", b["fiscal_year"].alias("fiscal_year")
    ).agg(*aggs)
    names = list(DASHBOARD_PERIODS) + [MONTH_ABBR[(s - 1 + i) % 12] for i in range(12)] + [f"q{q}" for q in range(1, 5)]
    cols = ["as_of_date", "kpi_id", "entity_id", "fiscal_year"]
    for n in names:
        val, pri = F.col(f"{n}_value"), F.col(f"{n}_prior")
        pct = F.when(pri != 0, (val.cast("decimal(38,10)") / pri.cast("decimal(38,10)") - 1) * 100)
        cols += [
            val.cast(KPI_VALUE).alias(f"{n}_value"),
            pri.cast(KPI_VALUE).alias(f"{n}_prior"),
            (val - pri).cast(KPI_VALUE).alias(f"{n}_delta"),
            F.round(pct, 4).cast("decimal(28,4)").alias(f"{n}_delta_pct"),
        ]
    return per.select(*cols)


def kpi_payload(dashboard: DataFrame) -> DataFrame:
    """Per dashboard row, a JSON document of the fiscal labels and four running periods.

    NULL values are written out as JSON nulls.
    """
    parts = [
        F.col("as_of_date").alias("as_of"),
        F.concat(F.lit("FY"), F.col("fiscal_year").cast("string")).alias("current_fiscal_year"),
        F.concat(F.lit("FY"), (F.col("fiscal_year") - 1).cast("string")).alias("previous_fiscal_year"),
    ]
    for p in DASHBOARD_PERIODS:
        parts.append(
            F.struct(
                F.col(f"{p}_value").alias("v"),
                F.col(f"{p}_prior").alias("p"),
                F.col(f"{p}_delta").alias("d"),
                F.col(f"{p}_delta_pct").alias("dp"),
            ).alias(p)
        )
    payload = F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})
    return dashboard.select("as_of_date", "kpi_id", "entity_id", payload.alias("payload"))


def snapshot_backfill(history: DataFrame, fresh: DataFrame) -> DataFrame:
    """Replace the as-of dates present in ``fresh``; keep every older snapshot as it was.

    The set of recomputed dates is the backfill window (a few dates), so the
    anti-join's right side is tiny and broadcast.
    """
    recomputed = fresh.select("as_of_date").distinct()
    kept = history.join(F.broadcast(recomputed), "as_of_date", "left_anti")
    return kept.unionByName(fresh.select(*history.columns))


def kpi_lookup(
    dashboard: DataFrame, payloads: DataFrame, kpi_definitions: DataFrame, as_of: dt.date,
    kpi_id: int = 1, days: int = 30,
) -> DataFrame:
    """The three dashboard reads, stacked with a ``read`` label.

    ``day``: every KPI of ``as_of`` with its running-period values;
    ``series``: one KPI's last ``days`` as-of dates, newest first;
    ``payload``: the day's JSON payloads with KPI code, name and format.
    The reads filter on ``as_of_date`` first, which prunes partitions of a
    snapshot table stored by as-of date.
    """
    defs = F.broadcast(kpi_definitions.select(F.col("kpi_id").cast("int"), "kpi_code", "kpi_name", "format"))
    day = dashboard.filter(F.col("as_of_date") == F.lit(as_of))
    pay = payloads.filter(F.col("as_of_date") == F.lit(as_of))
    series = dashboard.filter(
        (F.col("kpi_id") == kpi_id)
        & F.col("as_of_date").between(F.lit(as_of - dt.timedelta(days=days - 1)), F.lit(as_of))
    )
    keep = ["as_of_date", "kpi_id", "entity_id", "mtd_value", "qtd_value", "ytd_value", "last28_value"]
    day_rows = day.select(*keep).join(defs, "kpi_id").withColumn("payload", F.lit(None).cast("string"))
    series_rows = series.select(*keep).join(defs, "kpi_id").withColumn("payload", F.lit(None).cast("string"))
    pay_rows = (
        pay.join(defs, "kpi_id")
        .join(day.select("as_of_date", "kpi_id", "entity_id", *keep[3:]), ["as_of_date", "kpi_id", "entity_id"], "left")
    )
    cols = keep + ["kpi_code", "kpi_name", "format", "payload"]
    return (
        day_rows.select(F.lit("day").alias("read"), *cols)
        .unionByName(series_rows.select(F.lit("series").alias("read"), *cols))
        .unionByName(pay_rows.select(F.lit("payload").alias("read"), *cols))
        .orderBy("read", F.col("as_of_date").desc(), "kpi_id")
    )
