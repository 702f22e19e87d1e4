"""Small text helpers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that commerce feeds use for a missing id.
MISSING_IDS = ("", "None")


def valid_id(c: Column) -> Column:
    """True when an id is usable: not null, not '' and not the text 'None'."""
    return c.isNotNull() & ~c.isin(*MISSING_IDS)


def slug(value: str) -> str:
    """Column-name slug of a category value: lower case, spaces and '-' to '_', apostrophes dropped."""
    return re.sub(r"[ \-]", "_", value.replace("'", "")).lower()


def slug_col(c: Column) -> Column:
    """Column form of :func:`slug`."""
    return F.lower(F.regexp_replace(F.regexp_replace(c, "'", ""), r"[ \-]", "_"))
