"""Long-form KPIs and dashboard reads on a few made-up rows with known results."""

from __future__ import annotations

import datetime as dt

from cellarbook.operators import kpi

AS_OF = dt.date(2025, 3, 15)
DEFINITIONS = "kpi_id int, kpi_code string, kpi_name string, format string"


def test_daily_values_in_long_form(spark):
    first, second = kpi.MEASURES[:2]
    rows = [(AS_OF, 12.5, None, *[7.0] * (len(kpi.MEASURES) - 2))]
    daily = spark.createDataFrame(rows, "date_day date, " + ", ".join(f"`{m}` double" for m in kpi.MEASURES))
    definitions = spark.createDataFrame([(4, first, "First", "n"), (9, second, "Second", "n"), (10, "other", "Other", "n")], DEFINITIONS)
    found = kpi.kpi_daily(daily, definitions).collect()
    assert sorted((r.date_key, r.kpi_id, r.entity_id, float(r.value)) for r in found) == [(AS_OF, 4, 0, 12.5), (AS_OF, 9, 0, 0.0)]


def test_dashboard_reads(spark):
    days = [AS_OF - dt.timedelta(days=n) for n in (0, 1, 29, 30)] + [AS_OF + dt.timedelta(days=1)]
    rows = [(day, k, 0, *[float(10 * k + n)] * 4) for n, day in enumerate(days) for k in (1, 2)]
    dashboard = spark.createDataFrame(
        rows, "as_of_date date, kpi_id int, entity_id int, mtd_value double, qtd_value double, ytd_value double, last28_value double")
    payloads = spark.createDataFrame(
        [(AS_OF, 2, 0, "today"), (days[1], 2, 0, "yesterday")], "as_of_date date, kpi_id int, entity_id int, payload string")
    definitions = spark.createDataFrame([(1, "a", "Sales", "currency"), (2, "b", "Visits", "number")], DEFINITIONS)
    found = kpi.kpi_lookup(dashboard, payloads, definitions, AS_OF).collect()
    assert [(r.read, r.as_of_date, r.kpi_id, r.mtd_value, r.kpi_name, r.payload) for r in found] == [
        ("day", AS_OF, 1, 10.0, "Sales", None),
        ("day", AS_OF, 2, 20.0, "Visits", None),
        ("payload", AS_OF, 2, 20.0, "Visits", "today"),
        ("series", AS_OF, 1, 10.0, "Sales", None),
        ("series", days[1], 1, 11.0, "Sales", None),
        ("series", days[2], 1, 12.0, "Sales", None),
    ]
