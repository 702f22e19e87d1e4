"""Accounting export: ledger lines, sales receipts, receivables and adjustments.

:func:`ledger_lines` prepares every inventory-goods order line once: month
ends, refund and same-month flags, pricing flags, ledger class and the export
route the line belongs to. Each export is then one grouped aggregate over
those lines. The eighteen receipt routes are data (:data:`ROUTES`), so the
full-price and discounted receipts of all routes come from one aggregate each,
grouped by route, instead of one query per route and price kind.

``cases`` is ``round(sum(quantity) / max(case_size), 5)``; groups whose cases
round to 0 are dropped.

Flags keep SQL's three-valued logic: ``in_month`` is NULL for an unfulfilled,
unrefunded line and ``is_full_price`` is NULL when either price is unknown;
such lines fall out of every filter that tests them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarbook.config import DEFAULT_SETTINGS, Settings
from cellarbook.operators.star import MONEY
from cellarbook.session import materialize

CASES = "decimal(18,5)"

# Item types that are inventory goods.
INVENTORY_TYPES = ("Wine", "Bundle", "General Merchandise")

# Month labels of the export's reference numbers, January first.
MONTH_LABELS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sept", "Oct", "Nov", "Dec")

# Ledger class per sales channel; POS event lines go to the events class.
CHANNEL_CLASS = (("Club", "54 Wine Club"), ("Inbound", "43 Inbound"), ("Web", "56 Ecommerce"))
POS_CLASS = "50 TR"
EVENT_CLASS = "55 Events"

# Receipt routes: (number, label, channel, kind). Kinds: walk_out (Pickup or
# Carry Out), ship_home (Ship to the home state), ship_away (Ship elsewhere),
# unfulfilled (no fulfilled date), and the two POS event kinds.
ROUTES = (
    (1, "Club Pickup & Carry Out", "Club", "walk_out"),
    (2, "Club Ship CA", "Club", "ship_home"),
    (3, "Club Ship Non CA", "Club", "ship_away"),
    (4, "Club Unfulfilled", "Club", "unfulfilled"),
    (5, "Inbound Pickup & Carry Out", "Inbound", "walk_out"),
    (6, "Inbound Ship CA", "Inbound", "ship_home"),
    (7, "Inbound Ship Non CA", "Inbound", "ship_away"),
    (8, "Inbound Unfulfilled", "Inbound", "unfulfilled"),
    (9, "Web Pickup & Carry Out", "Web", "walk_out"),
    (10, "Web Ship CA", "Web", "ship_home"),
    (11, "Web Ship Non CA", "Web", "ship_away"),
    (12, "Web Unfulfilled", "Web", "unfulfilled"),
    (13, "POS Pickup & Carry Out", "POS", "walk_out"),
    (14, "POS Ship CA", "POS", "ship_home"),
    (15, "POS Ship Non CA", "POS", "ship_away"),
    (16, "POS Unfulfilled", "POS", "unfulfilled"),
    (17, "Event Fee", "POS", "event_fee"),
    (18, "Event Wine", "POS", "event_wine"),
)
# Within a channel the first matching kind wins, in this order.
KIND_ORDER = ("walk_out", "unfulfilled", "ship_home", "ship_away", "event_fee", "event_wine")

# Deposit account of sales receipts and account of deferred-revenue entries.
DEPOSIT_TO = "11300"
DEFERRED_ACCOUNT = "50001"

# Customer of a deferred-revenue entry, by ledger class.
DEFERRED_CUSTOMER = (
    ("43 Inbound", "Inbound Unfulfilled"),
    ("50 TR", "POS Unfulfilled"),
    ("55 Events", "Event Unfulfilled"),
    ("56 Ecommerce", "Web Unfulfilled"),
    ("40 WH Sales", "Distribution Unfulfilled"),
    ("80 Admin", "Admin Unfulfilled"),
    ("54 Wine Club", "Wine Club Unfulfilled"),
    ("30 Production", "Production Unfulfilled"),
    ("60 Marketing", "Marketing Unfulfilled"),
    ("88 Art/Shareholder", "Ownership Unfulfilled"),
)


def _month_label(d: Column) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_LABELS]), F.month(d))


def _kind_test(kind: str, home_state: str) -> Column:
    method, state, event = F.col("delivery_method"), F.col("state_code"), F.col("event_fee_or_wine")
    in_month = F.col("in_month")
    return {
        "walk_out": method.isin("Pickup", "Carry Out") & in_month,
        "unfulfilled": F.col("fulfilled_date").isNull(),
        "ship_home": (method == "Ship") & (state == home_state) & in_month,
        "ship_away": (method == "Ship") & (state != home_state) & in_month,
        "event_fee": (event == "Event Fee") & in_month,
        "event_wine": (event == "Event Wine") & in_month,
    }[kind]


def _route_number(home_state: str) -> Column:
    """Number of the first route whose channel and condition match, else NULL."""
    channel, event = F.col("channel"), F.col("event_fee_or_wine")
    ordered = sorted(ROUTES, key=lambda r: (r[2] != "Club", r[2] != "Inbound", r[2] != "Web",
                                            KIND_ORDER.index(r[3])))
    out = F.lit(None).cast("int")
    for n, _, ch, kind in reversed(ordered):
        cond = (channel == ch) & _kind_test(kind, home_state)
        if ch == "POS" and kind not in ("event_fee", "event_wine"):
            cond = cond & event.isNull()
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(n)).otherwise(out)
    return out


def _class_code() -> Column:
    channel, event = F.col("channel"), F.col("event_fee_or_wine")
    out = F.when((channel == "POS") & event.isNull(), POS_CLASS).when(
        (channel == "POS") & event.isNotNull(), EVENT_CLASS
    )
    for ch, code in reversed(CHANNEL_CLASS):
        out = F.when(channel == ch, F.lit(code)).otherwise(out)
    return out


def ledger_lines(lines: DataFrame, variant_dim: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Inventory-goods lines sold without an external vendor, prepared for export.

    The list price is joined on SKU from every variant carrying it, so a SKU
    shared by several variants repeats its lines, as the export has always
    done; run the uniqueness check on SKUs to see where that happens.
    """
    prices = variant_dim.filter(F.col("sku").isNotNull()).select("sku", F.col("price").alias("variant_price"))
    base = lines.filter(
        F.col("external_order_vendor").isNull() & F.col("item_type").isin(*INVENTORY_TYPES)
    ).join(prices, "sku", "left")
    paid, fulfilled = F.col("paid_date"), F.col("fulfilled_date")
    refunded = F.col("refund_order_id").isNotNull() | F.col("linked_order_id").isNotNull()
    qty, sub = F.col("quantity"), F.col("product_subtotal")
    unit_price = F.when(qty > 0, (sub / qty).cast("decimal(28,10)"))
    prepared = base.select(
        "order_item_id",
        "order_id",
        "customer_id",
        "refund_order_id",
        "linked_order_id",
        "sku",
        "paid_date",
        "fulfilled_date",
        "fulfillment_status",
        F.last_day(fulfilled).alias("month_end_fulfilled"),
        F.last_day(paid).alias("month_end_paid"),
        F.month(paid).alias("month_number"),
        _month_label(paid).alias("month_name"),
        "channel",
        "delivery_method",
        "quantity",
        "product_subtotal",
        "extrapolated_price",
        "case_size",
        "unit",
        "event_fee_or_wine",
        "state_code",
        refunded.alias("is_refunded"),
        ((F.trunc(fulfilled, "month") == F.trunc(paid, "month")) | refunded).alias("in_month"),
        "variant_price",
        unit_price.alias("unit_price_from_order"),
    )
    full = F.when(
        F.col("unit_price_from_order").isNull() | F.col("variant_price").isNull(), F.lit(None).cast("boolean")
    ).otherwise(F.round(F.col("unit_price_from_order"), 2) == F.round(F.col("variant_price"), 2))
    route = _route_number(settings.home_state)
    return prepared.select(
        "*",
        full.alias("is_full_price"),
        (F.col("product_subtotal") == 0).alias("zero_dollar_order"),
        ((F.col("quantity") < 0) | (F.col("product_subtotal") < 0)).alias("refund_order_item"),
        _class_code().alias("class_code"),
        route.alias("route"),
        F.when(route.isNotNull(), F.concat_ws("", F.col("month_name"), F.lit("C7."), route.cast("string")))
        .alias("ref_number"),
    )


def _route_labels() -> Column:
    out = F.lit(None).cast("string")
    for n, label, _, _ in reversed(ROUTES):
        out = F.when(F.col("route") == n, F.lit(label)).otherwise(out)
    return out


def _cases() -> Column:
    """Cases of a group: summed quantity over the case size, to 5 places; NULL without a case size."""
    size = F.nullif(F.max("case_size"), F.lit(0)).cast("decimal(18,5)")
    return F.round(F.sum("quantity").cast("decimal(28,5)") / size, 5)


def _fulfilled_in_month() -> Column:
    return F.col("in_month") & (F.col("month_end_fulfilled") == F.col("month_end_paid"))


def _on_receipt(routes: list[int], same_month: bool, unrefunded: bool, full_price: bool) -> Column:
    """Lines that a receipt of these routes takes."""
    taken = (
        F.col("route").isin(*routes)
        & (F.col("case_size") > 0)
        & (F.col("product_subtotal") != 0)
        & (F.col("is_full_price") == F.lit(full_price))
    )
    if same_month:
        taken = taken & _fulfilled_in_month()
    if unrefunded:
        taken = taken & ~F.col("is_refunded")
    return taken


def _receivable() -> Column:
    return (
        F.col("fulfilled_date").isNull()
        & (F.col("quantity") > 0)
        & (F.col("product_subtotal") != 0)
        & ~F.col("is_refunded")
    )


def _free_in_month() -> Column:
    return _fulfilled_in_month() & (F.col("product_subtotal") == 0)


def _deferred() -> Column:
    return ~F.col("in_month") & F.col("month_end_fulfilled").isNotNull() & ~F.col("is_refunded")


def _receipt_frame(lines: DataFrame, routes: list[int], date_col: str, same_month: bool,
                   unrefunded: bool, full_price: bool) -> DataFrame:
    kept = lines.filter(_on_receipt(routes, same_month, unrefunded, full_price))
    keys = ["route", F.col(date_col).alias("transaction_date"), "sku", "extrapolated_price", "unit"]
    if not full_price:
        keys += ["unit_price_from_order", "case_size"]
    agg = kept.groupBy(*keys).agg(
        F.max("ref_number").alias("ref_number"),
        F.max("class_code").alias("class_code"),
        _cases().alias("quantity"),
    ).filter(F.col("quantity") != 0)
    cols = [
        _route_labels().alias("customer"),
        "transaction_date",
        "ref_number",
        "class_code",
        F.col("sku").alias("item"),
    ]
    if full_price:
        cols.append(F.col("extrapolated_price").cast(MONEY).alias("price"))
    else:
        discounted = F.round(F.col("unit_price_from_order") * F.col("case_size"), 2).cast(MONEY)
        cols += [discounted.alias("price")]
    cols += [F.col("quantity").cast(CASES), "unit"]
    if not full_price:
        cols.append(F.round("unit_price_from_order", 4).cast("decimal(18,4)").alias("unit_price"))
    cols += [F.lit(DEPOSIT_TO).alias("deposit_to"), "route"]
    return agg.select(*cols)


FULFILLED_ROUTES = [n for n, _, _, kind in ROUTES if kind != "unfulfilled"]
UNFULFILLED_ROUTES = [n for n, _, _, kind in ROUTES if kind == "unfulfilled"]


def sales_receipts(lines: DataFrame) -> DataFrame:
    """Full-price receipts of the fourteen fulfilled routes, paid and fulfilled in one month."""
    return _receipt_frame(lines, FULFILLED_ROUTES, "month_end_fulfilled", True, False, True)


def sales_receipts_discounted(lines: DataFrame) -> DataFrame:
    """Receipts of lines not at list price (below or above), by realised unit price."""
    return _receipt_frame(lines, FULFILLED_ROUTES, "month_end_fulfilled", True, False, False)


def unfulfilled_receipts(lines: DataFrame) -> DataFrame:
    """Full-price receipts of unfulfilled, unrefunded lines by paid month end."""
    return _receipt_frame(lines, UNFULFILLED_ROUTES, "month_end_paid", False, True, True)


def unfulfilled_receipts_discounted(lines: DataFrame) -> DataFrame:
    """Discounted receipts of unfulfilled, unrefunded lines by paid month end."""
    return _receipt_frame(lines, UNFULFILLED_ROUTES, "month_end_paid", False, True, False)


def outstanding_receivables(lines: DataFrame) -> DataFrame:
    """Cases paid for but not fulfilled, valued at the list case price."""
    agg = lines.filter(_receivable()).groupBy("month_end_paid", "month_name", "sku", "unit").agg(
        F.max("class_code").alias("class_code"),
        _cases().alias("quantity"),
        F.max("extrapolated_price").alias("list_price"),
    ).filter(F.col("quantity") != 0)
    return agg.select(
        F.col("month_end_paid").alias("transaction_date"),
        F.concat_ws("", F.year("month_end_paid").cast("string"), F.lit(" - "), F.col("month_name")).alias("display_time"),
        "class_code",
        F.col("sku").alias("item"),
        F.col("quantity").cast(CASES),
        "unit",
        (F.col("quantity") * F.col("list_price")).cast(MONEY).alias("value_on_street"),
    )


def no_charge_accounts(staged_customers: DataFrame, account_map: DataFrame) -> DataFrame:
    """Customers with a no-charge guest type, mapped by full name to a ledger class and account."""
    kept = staged_customers.filter(
        F.col("no_charge_guest_type").isNotNull() & (F.col("no_charge_guest_type") != "")
    )
    full_name = F.trim(F.concat_ws(" ", F.col("first_name"), F.col("last_name")))
    named = kept.select("customer_id", full_name.alias("full_name"), "no_charge_guest_type")
    accounts = account_map.select(
        F.col("no_charge_account").alias("full_name"), "no_charge_class", "no_charge_gl"
    )
    return named.join(accounts, "full_name", "left").select(
        "customer_id", "full_name", "no_charge_guest_type", "no_charge_class", "no_charge_gl"
    )


def no_charge_adjustments(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Negated cases of zero-value lines of no-charge accounts, by month, account and SKU.

    The reference number counts the accounts of a month in name order. The
    accounts table holds a few house customers, so the join is broadcast by
    the planner; the numbering window runs over the already aggregated rows of
    one month.
    """
    kept = lines.filter(_free_in_month()).join(accounts.select("customer_id", F.col("full_name").alias("customer"), "no_charge_class", "no_charge_gl"),
           "customer_id")
    agg = kept.groupBy(
        "no_charge_gl", "month_end_fulfilled", "customer", "no_charge_class", "sku", "month_name"
    ).agg(_cases().alias("cases")).filter(F.col("cases") != 0)
    n = F.dense_rank().over(Window.partitionBy("month_end_fulfilled").orderBy("customer"))
    return agg.select(
        F.concat_ws("", F.col("month_name"), F.lit("InvAdj"), n.cast("string")).alias("ref_number"),
        F.col("no_charge_gl").alias("account"),
        F.col("month_end_fulfilled").alias("transaction_date"),
        F.concat_ws("", F.col("month_name"), F.lit(" No Charge Inv Adjust")).alias("memo"),
        F.col("sku").alias("item"),
        (-F.col("cases")).cast(CASES).alias("quantity"),
        "customer",
        F.col("no_charge_class").alias("class_code"),
    )


def export_ledger_totals(export_ledger: DataFrame) -> DataFrame:
    """Previously exported quantities summed per paid month, item and class."""
    return export_ledger.groupBy("payment_date", "item", "class_code").agg(
        F.sum("exported_quantity").cast(CASES).alias("exported_quantity"),
        F.count(F.lit(1)).alias("export_count"),
        F.max("exported_at").alias("last_exported_at"),
    )


def export_entries(deferred: DataFrame) -> DataFrame:
    """Deferred entries as ledger rows, without the time of posting."""
    return deferred.select("payment_date", "item", "class_code", F.col("quantity").cast(CASES).alias("exported_quantity"))


def deferred_revenue(lines: DataFrame, export_totals: DataFrame) -> DataFrame:
    """Cases paid in one month and fulfilled in another, less what was already exported."""
    base = lines.filter(_deferred()).groupBy(
        F.col("month_end_paid").alias("payment_date"), F.col("sku").alias("item"), "class_code", "month_name"
    ).agg(_cases().alias("current_quantity")).filter(F.col("current_quantity") != 0)
    exported = export_totals.select("payment_date", "item", "class_code", F.col("exported_quantity"))
    remaining = (
        base.join(exported, ["payment_date", "item", "class_code"], "left")
        .withColumn(
            "quantity",
            F.round(F.col("current_quantity") - F.coalesce(F.col("exported_quantity"), F.lit(0)), 5),
        )
        .filter((F.col("quantity") > 0) & F.col("class_code").isNotNull())
    )
    n = F.dense_rank().over(Window.partitionBy("payment_date").orderBy("class_code"))
    customer = F.lit(None).cast("string")
    for code, name in reversed(DEFERRED_CUSTOMER):
        customer = F.when(F.col("class_code") == code, F.lit(name)).otherwise(customer)
    return remaining.select(
        F.concat_ws("", F.col("month_name"), F.lit("DefRev"), n.cast("string")).alias("ref_number"),
        F.lit(DEFERRED_ACCOUNT).alias("account"),
        F.concat_ws("", F.col("month_name"), F.lit(" Fulfilled Inv Adjust")).alias("memo"),
        "item",
        F.col("quantity").cast(CASES),
        customer.alias("customer"),
        "class_code",
        "payment_date",
    )


# --------------------------------------------------------------------------- lines without an export

# Columns of the list of lines that finance books by hand.
GAP_COLUMNS = ["order_item_id", "order_id", "customer_id", "sku", "channel", "paid_date", "fulfilled_date", "quantity", "product_subtotal"]


def _export_groups() -> Column:
    """The groups of lines, one per export, that a ledger line is added up in."""
    def group(taken: Column, export: str, *keys: str) -> Column:
        return F.when(taken, F.struct(F.lit(export).alias("export"), "sku", F.to_json(F.struct(*keys)).alias("keys")))

    groups = []
    for full_price in (True, False):
        prices = ["extrapolated_price", "unit"] + ([] if full_price else ["unit_price_from_order", "case_size"])
        receipt, name = ["route", *prices], "full price" if full_price else "discounted"
        groups += [
            group(_on_receipt(FULFILLED_ROUTES, True, False, full_price), name, "month_end_fulfilled", *receipt),
            group(_on_receipt(UNFULFILLED_ROUTES, False, True, full_price), f"unfulfilled, {name}", "month_end_paid", *receipt),
        ]
    return F.array(
        *groups,
        group(_receivable(), "receivables", "month_end_paid", "unit"),
        group(_free_in_month() & F.col("no_charge_name").isNotNull(), "no charge",
              "month_end_fulfilled", "no_charge_name", "no_charge_class", "no_charge_gl"),
        group(_deferred() & F.col("class_code").isNotNull(), "deferred", "month_end_paid", "class_code"),
    )


def _gap_reason() -> Column:
    """Why no export takes a line: the first of these that holds."""
    free, refunded = F.col("product_subtotal") == 0, F.col("is_refunded")
    return (
        F.when(F.coalesce("case_size", F.lit(0)) <= 0, "no case size for the SKU")
        .when(free & F.col("fulfilled_date").isNull(), "free of charge and not fulfilled")
        .when(free & F.col("no_charge_name").isNull(), "free of charge without a no-charge account")
        .when(refunded & F.col("fulfilled_date").isNull(), "refunded and not fulfilled")
        .when(refunded & (F.col("month_end_fulfilled") != F.col("month_end_paid")), "refunded and fulfilled in another month")
        .when(_deferred() & F.col("class_code").isNull(), "no ledger class for the channel")
        .when(F.col("route").isNull() & ~_deferred(), "no route for the channel, delivery and state")
        .when(F.col("is_full_price").isNull() & ~_deferred(), "no unit price or list price")
        .otherwise("cancelled out by other lines")
    )


def export_gaps(lines: DataFrame, ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Paid inventory lines that reach none of the accounting exports, with the reason.

    ``lines`` are all order lines and ``ledger`` those prepared for export. Exports add
    lines up and leave out groups of zero cases, so a line is exported only if one of its
    groups is. Deferred lines count as exported when their cases are due or were posted before.
    """
    named = accounts.select("customer_id", F.col("full_name").alias("no_charge_name"), "no_charge_class", "no_charge_gl")
    prepared = materialize(ledger.join(named, "customer_id", "left"))
    grouped = prepared.select("order_item_id", "quantity", "case_size", F.explode(_export_groups()).alias("group"))
    grouped = grouped.filter("group is not null")
    exported = grouped.groupBy("group").agg(_cases().alias("cases")).filter("cases != 0").select("group")
    reached = grouped.join(exported, "group").select(F.col("order_item_id").alias("reached_id")).distinct()
    missed = prepared.filter("paid_date is not null").join(reached, F.col("order_item_id").eqNullSafe(F.col("reached_id")), "left_anti")
    # A line stands in the ledger once per list price of its SKU.
    rest = F.struct(_gap_reason().alias("reason"), *GAP_COLUMNS[1:])
    missed = missed.groupBy("order_item_id").agg(F.min(rest).alias("line")).select("order_item_id", "line.*")
    outside = lines.filter(
        F.col("external_order_vendor").isNotNull() & F.col("item_type").isin(*INVENTORY_TYPES) & F.col("paid_date").isNotNull()
    ).withColumn("reason", F.lit("sold through an external vendor"))
    return missed.select(*GAP_COLUMNS, "reason").unionByName(outside.select(*GAP_COLUMNS, "reason"))
