"""Schemas of the JSON documents carried in the feeds.

Every leaf is declared as a string and cast afterwards: ``from_json`` keeps the
raw text of a number, boolean or object when the field is a string, so a
numeric string such as ``"12"`` and the number ``12`` both arrive as ``"12"``.
Typed leaves would silently turn such values into NULL.

Each schema ends with ``_corrupt``, which keeps the text of a document with a
field of an unexpected type; :func:`is_json_object` tells whether a text is a
document at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT = "_corrupt"


def _schema(ddl: str) -> str:
    """A document schema in DDL form, with the corrupt-record column appended."""
    return " ".join(ddl.split()) + f", `{CORRUPT}` string"


_ORDER_HEADER = """
    id string, orderNumber string, customerId string, posProfileId string, refundOrderId string,
    orderSubmittedDate string, orderPaidDate string, orderFulfilledDate string,
    createdAt string, updatedAt string,
    channel string, orderDeliveryMethod string, externalOrderVendor string,
    paymentStatus string, fulfillmentStatus string, shippingStatus string,
    salesAttributionCode string, taxSaleType string,
    subTotal string, shipTotal string, taxTotal string, tipTotal string, total string,
    totalAfterTip string,
    salesAssociate struct<accountId: string, name: string>,
    billTo string, shipTo string,
    metaData struct<`tasting-lounge`: string, `event-fee-or-wine`: string,
                    `event-specific-sale`: string, `event-revenue-relization-date`: string>,
    linkedOrders array<struct<orderId: string, purchaseType: string>>,
    fulfillments array<struct<id: string>>
    """
_ORDER_CHILDREN = """
    promotions array<struct<id: string, promotionId: string, title: string,
                            productValue: string, shippingValue: string, totalValue: string>>,
    items array<struct<id: string, purchaseType: string, type: string, productTitle: string,
                       productSlug: string, productId: string, productVariantTitle: string,
                       productVariantId: string, sku: string, taxType: string, quantity: string,
                       price: string, comparePrice: string, originalPrice: string,
                       costOfGood: string, bottleDeposit: string, tax: string>>
    """
ORDER = _schema(f"{_ORDER_HEADER}, {_ORDER_CHILDREN}")
# For jobs that read neither line items nor promotions, the bulk of a document.
ORDER_HEADER = _schema(_ORDER_HEADER)

# For jobs that only add up orders by day.
ORDER_TOTALS = _schema("id string, orderPaidDate string, updatedAt string, subTotal string, total string")

# billTo / shipTo are kept as raw text so that a missing field, JSON null and
# an empty object can be told apart; this schema types the address itself.
ADDRESS = (
    "id string, firstName string, lastName string, company string, phone string, "
    "address string, address2 string, city string, stateCode string, zipCode string, "
    "countryCode string"
)

_TAG = (
    "struct<id: string, title: string, objectType: string, type: string, "
    "appliesToCondition: string, createdAt: string, updatedAt: string>"
)

CUSTOMER = _schema(
    f"""
    id string, honorific string, firstName string, lastName string, birthDate string,
    city string, stateCode string, zipCode string, countryCode string,
    emailMarketingStatus string, hasAccount string, lastActivityDate string,
    createdAt string, updatedAt string,
    orderInformation struct<orderCount: string, lifetimeValue: string, grossProfit: string,
                            acquisitionChannel: string, currentClubTitle: string,
                            isActiveClubMember: string, lastOrderId: string,
                            lastOrderDate: string>,
    metaData struct<`no-charge-guest-type`: string>,
    emails array<struct<id: string, email: string, status: string>>,
    phones array<struct<id: string, phone: string>>,
    tags array<{_TAG}>,
    groups array<{_TAG}>,
    clubs array<struct<clubMembershipId: string, clubId: string, clubTitle: string,
                       signupDate: string, cancelDate: string>>,
    products array<struct<purchaseDate: string,
                          product: struct<productId: string, sku: string, title: string,
                                          price: string, quantity: string>>>
    """
)

PRODUCT = _schema(
    """
    id string, title string, subTitle string, type string, slug string, webStatus string,
    adminStatus string, vendorId string, departmentId string, department struct<title: string>,
    createdAt string, updatedAt string,
    wine struct<type: string, varietal: string, vintage: string, alcoholPercentage: string>,
    variants array<struct<id: string, title: string, sku: string, volumeInML: string,
                          price: string, costOfGood: string, comparePrice: string,
                          bottleDeposit: string>>
    """
)

MEMBERSHIP = _schema(
    """
    id string, status string, customerId string, clubId string, clubType string,
    orderDeliveryMethod string, cancellationReason string, cancellationComments string,
    acquisitionChannel string, currentNumberOfShipments string,
    salesAssociate struct<accountId: string, name: string>,
    signupDate string, cancelDate string, lastProcessedDate string,
    createdAt string, updatedAt string,
    onHolds array<struct<id: string, startDate: string, endDate: string,
                         holdReason: string, holdComments: string>>
    """
)

GUEST = _schema(
    """
    id string, businessGroupId string, optInSource string, isArchived string,
    createdAtTimestamp string, updatedAtTimestamp string,
    patron struct<id: string, email: string, firstName: string, lastName: string>,
    phone array<struct<phone: string>>,
    day array<struct<type: string, day: string, month: string, year: string>>,
    link array<string>,
    patronProfileDietaryRestriction array<string>,
    patronProfileHospitalityPreference array<string>,
    attribute array<string>, businessGuestProfile array<string>, tag array<string>
    """
)

_PATRON = "struct<id: string, email: string, firstName: string, lastName: string>"

RESERVATION = _schema(
    f"""
    id string, dateTime string, partySize string, versionId string, partyState string,
    isCancelled string,
    experience struct<id: string, name: string, amountCents: string>,
    subtotalCents string, taxCents string, totalPriceCents string, netAmountPaidCents string,
    ownerPatron {_PATRON}, dinerPatron {_PATRON},
    createdTimestamp string,
    payment array<struct<tockFeeCents: string, processorFeeCents: string>>,
    keyValue array<struct<attribute: string, attributeValue: string>>,
    note array<string>
    """
)


def parse(data: Column, schema: str) -> Column:
    """Parse JSON text; a field of an unexpected type is NULL and the others keep their values."""
    return F.from_json(data, schema, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})


def is_json_object(data: Column) -> Column:
    """True when the text is exactly one JSON object, whatever its fields hold.

    Wrapped in brackets the text must be an array of one element, which also
    rejects anything that follows the closing brace.
    """
    text = F.btrim(data, F.lit(" \t\r\n"))
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(text.startswith("{") & text.endswith("}") & alone, F.lit(False))


def cents(c: Column) -> Column:
    """A cent amount leaf (number or numeric string) as ``bigint``; bad text is NULL."""
    return c.try_cast("bigint")


def cents_or_zero(c: Column) -> Column:
    """A cent amount leaf with missing, null or unreadable values as 0."""
    return F.coalesce(cents(c), F.lit(0).cast("bigint"))
