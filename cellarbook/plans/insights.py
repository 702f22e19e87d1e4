"""Jobs on how customers, club members and wines behave over time."""

from __future__ import annotations

import datetime as dt

from cellarbook.config import DEFAULT_AS_OF
from cellarbook.functions.periods import add_months, month_start
from cellarbook.operators import demand, finance, retention, staging, star, timeline, visits
from cellarbook.plans.warehouse import Warehouse
from cellarbook.session import new_table_path

# First and last day on which the cancellation model looks back at active members, a month apart.
FIRST_LESSON, LESSONS = dt.date(2023, 7, 15), 18


def customer_timeline(spark, folder):
    """Each customer's orders and club steps in order of time, written sorted by customer."""
    w = Warehouse(spark, folder)
    events = timeline.customer_events(w.orders, w.memberships, star.fct_membership_hold(w.staged_holds))
    path = new_table_path(spark, "customer_timeline")
    return timeline.write_clustered(timeline.customer_timeline(events), path, ["customer_id", "event_number"])


def visit_purchase_match(spark, folder):
    """What the visitors of each tasting bought on the same day."""
    w = Warehouse(spark, folder)
    emails = staging.stage_customer_emails(w.current_customers)
    return visits.visit_purchases(w.fct_reservation, w.customers, emails, w.fct_order)


def products_bought_together(spark, folder):
    """Pairs of products that are bought in the same order more often than by chance."""
    return demand.products_bought_together(Warehouse(spark, folder).order_items)


def wine_demand_forecast(spark, folder):
    """Monthly bottles per wine for the half year from the reporting month."""
    return demand.wine_demand_forecast(Warehouse(spark, folder).order_items, month_start(DEFAULT_AS_OF))


def club_retention_cohorts(spark, folder):
    """Share of club members still active after each month, by month of signup."""
    return retention.club_retention_cohorts(Warehouse(spark, folder).memberships, DEFAULT_AS_OF)


def club_cancel_risk(spark, folder):
    """Chance that each active club member cancels within 90 days; the model is written first."""
    w = Warehouse(spark, folder)
    lessons = [add_months(FIRST_LESSON, i) for i in range(LESSONS)]
    path = new_table_path(spark, "cancel_model")
    retention.cancel_model(retention.member_days(w.memberships, w.orders, lessons)).write.parquet(path)
    members = retention.member_days(w.memberships, w.orders, [DEFAULT_AS_OF])
    return retention.cancel_risk(members, spark.read.parquet(path))


def ledger_export_gaps(spark, folder):
    """Sold inventory lines that reach none of the accounting exports, with the reason."""
    w = Warehouse(spark, folder)
    return finance.export_gaps(w.order_lines, w.ledger_lines, w.no_charge_accounts)
