"""A warehouse folder with every derived table available as a lazy DataFrame.

:class:`Warehouse` wires the operators together: feeds -> current documents ->
staging -> dimensions and facts. Nothing runs until an action; each property is
built once per instance so composed jobs share the same plan fragments.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cellarbook.config import DEFAULT_SETTINGS, Settings
from cellarbook.operators import customers as C
from cellarbook.operators import finance, kpi, revenue, staging, star
from cellarbook.session import materialize, use_utc
from cellarbook.sources.tables import read_table


class Warehouse:
    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings = DEFAULT_SETTINGS,
        overrides: dict[str, DataFrame] | None = None,
    ):
        self.spark = use_utc(spark)
        self.folder = folder
        self.settings = settings
        self.overrides = dict(overrides or {})
        self.pinned: set[str] = set()

    def pin(self, name: str, df: DataFrame) -> DataFrame:
        """Use ``df`` (typically a table just written) as the derived table ``name``.

        Every table built from ``name`` afterwards reads ``df`` instead of
        recomputing it, so a refresh parses the documents once.
        """
        if not isinstance(getattr(type(self), name, None), cached_property):
            raise AttributeError(f"not a derived table: {name}")
        self.__dict__[name] = df
        self.pinned.add(name)
        return df

    def table(self, name: str) -> DataFrame:
        """A table of the folder, unless an override (such as a raw table) replaces it."""
        if name in self.overrides:
            return self.overrides[name]
        return read_table(self.spark, self.folder, name)

    @property
    def tz(self) -> str:
        return self.settings.business_tz

    # current documents
    @cached_property
    def current_orders(self) -> DataFrame:
        return staging.current_orders(self.table("order_feed"))

    @cached_property
    def current_order_headers(self) -> DataFrame:
        """Current orders for jobs that need no items; a written table of whole orders prunes them itself."""
        if "current_orders" in self.pinned:
            return self.current_orders
        return staging.current_order_headers(self.table("order_feed"))

    @cached_property
    def current_customers(self) -> DataFrame:
        return staging.current_customers(self.table("customer_feed"))

    @cached_property
    def current_products(self) -> DataFrame:
        return staging.current_products(self.table("product_feed"))

    @cached_property
    def current_memberships(self) -> DataFrame:
        return staging.current_memberships(self.table("membership_feed"))

    @cached_property
    def current_guests(self) -> DataFrame:
        return staging.current_guests(self.table("guest_feed"))

    @cached_property
    def current_reservations(self) -> DataFrame:
        return staging.current_reservations(self.table("reservation_feed"))

    # staging
    @cached_property
    def orders(self) -> DataFrame:
        return staging.stage_orders(self.current_order_headers, self.tz)

    @cached_property
    def order_items(self) -> DataFrame:
        return staging.stage_order_items(self.current_orders, self.tz)

    @cached_property
    def order_item_rows(self) -> DataFrame:
        return staging.order_item_rows(self.current_orders, self.tz)

    @cached_property
    def staged_holds(self) -> DataFrame:
        return staging.stage_membership_holds(self.current_memberships)

    @cached_property
    def customers(self) -> DataFrame:
        return staging.stage_customers(self.current_customers, self.tz)

    @cached_property
    def products(self) -> DataFrame:
        return staging.stage_products(self.current_products, self.tz)

    @cached_property
    def variants(self) -> DataFrame:
        return staging.stage_product_variants(self.current_products, self.tz)

    @cached_property
    def memberships(self) -> DataFrame:
        return staging.stage_memberships(self.current_memberships, self.tz)

    @cached_property
    def reservations(self) -> DataFrame:
        return staging.stage_reservations(self.current_reservations)

    # dimensions and facts
    @cached_property
    def dim_customer(self) -> DataFrame:
        return star.dim_customer(self.current_customers, self.customers)

    @cached_property
    def dim_product_variant(self) -> DataFrame:
        return star.dim_product_variant(self.variants, self.products, self.table("case_sizes"))

    @cached_property
    def dim_experience(self) -> DataFrame:
        return star.dim_experience(self.reservations, self.table("experience_attribution"))

    @cached_property
    def fct_order(self) -> DataFrame:
        return star.fct_order(self.orders)

    @cached_property
    def fct_order_item(self) -> DataFrame:
        return star.fct_order_item(self.order_lines)

    @cached_property
    def fct_reservation(self) -> DataFrame:
        return star.fct_reservation(self.reservations, self.dim_experience)

    @cached_property
    def order_revenue(self) -> DataFrame:
        return revenue.order_revenue_base(self.current_orders, self.tz)

    @cached_property
    def order_lines(self) -> DataFrame:
        """Order lines with currency amounts, dates, case data and header fields."""
        return star.order_lines(self.order_item_rows, self.dim_product_variant)

    @cached_property
    def membership_flow(self) -> DataFrame:
        return revenue.membership_flow_daily(self.memberships)

    def daily_revenue(self, as_of):
        return revenue.daily_revenue(
            self.spark, self.order_revenue, self.fct_reservation, self.memberships, as_of, self.settings
        )

    # customers
    def purchase_metrics(self, as_of):
        return C.customer_purchase_metrics(self.order_lines, as_of)

    def segmentation(self, as_of: dt.date) -> DataFrame:
        """One wide row of labels and measures per customer."""
        # Order lines feed five of the parts and the metrics three; each is
        # written once so the document parsing behind them is not repeated.
        lines = materialize(self.order_lines)
        metrics = materialize(C.customer_purchase_metrics(lines, as_of))
        return C.customer_segmentation(
            C.customer_profile(self.current_customers, self.customers),
            C.customer_geography(self.customers, self.table("zip_ruca")),
            metrics,
            C.customer_channel_mix(self.fct_order),
            C.customer_primary_associate(self.order_items),
            C.customer_club_history(self.customers, self.memberships, as_of),
            C.customer_price_tier(lines),
            C.customer_top_preferences(lines),
            C.customer_favorite_month(lines),
            C.customer_seasonal_affinity(lines),
            C.customer_rfm(metrics),
            C.customer_lifecycle(self.customers, metrics),
        )

    def kpi_cards(self, as_of: dt.date) -> dict[str, DataFrame]:
        """The to-date cards of the dashboard by name."""
        revenue_by_day = (self.order_revenue, self.fct_reservation, as_of, self.settings)
        return {
            "bottles_sold_kpis": kpi.bottles_sold_kpis(self.order_lines, self.products, as_of, self.settings),
            "wine_revenue_kpis": kpi.wine_revenue_kpis(self.fct_order, as_of, self.settings),
            "tasting_fee_kpis": kpi.tasting_fee_kpis(self.fct_order, as_of, self.settings),
            "revenue_fy_kpis": kpi.revenue_fy_kpis(*revenue_by_day),
            "revenue_monthly_kpis": kpi.revenue_monthly_kpis(*revenue_by_day),
            "revenue_quarterly_kpis": kpi.revenue_quarterly_kpis(*revenue_by_day),
            "club_signup_kpis": kpi.club_signup_kpis(self.membership_flow, as_of, self.settings),
        }

    # finance
    @cached_property
    def ledger_lines(self) -> DataFrame:
        return finance.ledger_lines(self.order_lines, self.dim_product_variant, self.settings)

    @cached_property
    def no_charge_accounts(self) -> DataFrame:
        return finance.no_charge_accounts(self.customers, self.table("charge_account_map"))
