"""cellarbook: a Spark warehouse for direct-to-consumer wine sales.

The package turns raw JSON feeds (commerce orders, customers, products and
club memberships, plus reservation-system exports) into a star schema,
daily revenue and KPI tables, customer segments and accounting exports.
Every job is a DataFrame-to-DataFrame function built from Spark built-ins,
so Catalyst plans, prunes and parallelises the whole flow.
"""

from cellarbook.config import Settings, DEFAULT_SETTINGS

__all__ = ["Settings", "DEFAULT_SETTINGS"]
