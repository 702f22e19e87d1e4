"""Tables that become current only when their tests pass.

Row tests are counted by an ``Observation`` while the new version is written, and
uniqueness on what was written. The manifest line that makes a version current
follows only if all of the table's tests pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cellarbook.config import DEFAULT_AS_OF
from cellarbook.operators import kpi
from cellarbook.plans.warehouse import Warehouse
from cellarbook.session import materialize, new_table_path
from cellarbook.sources.store import VersionedTable


@dataclass(frozen=True)
class Test:
    """A declared test: ``not_null``, ``unique`` (also of several columns) or ``accepted_values``."""

    __test__ = False  # not a case for test runners
    columns: tuple[str, ...]
    kind: str
    accepted: tuple = ()

    @property
    def name(self) -> str:
        return f"{'+'.join(self.columns)}.{self.kind}"

    def fails(self) -> Column:
        """Whether a row fails a test that looks at one row."""
        value = F.col(self.columns[0])
        return value.isNull() if self.kind == "not_null" else ~value.isin(*self.accepted)

    def repeated(self, df: DataFrame) -> int:
        """Repeated values; null passes for one column and groups together in a combination."""
        rows = df.dropna(subset=list(self.columns)) if len(self.columns) == 1 else df
        return rows.groupBy(*self.columns).count().filter("count > 1").count()


def not_null(*columns: str) -> list[Test]:
    return [Test((c,), "not_null") for c in columns]


KPI_KEY = ("kpi_id", "entity_id")
TESTS = {
    "kpi_daily": [*not_null("kpi_id", "date_key", "value"), Test(("date_key", *KPI_KEY), "unique")],
    "kpi_dashboard": [*not_null("as_of_date", "kpi_id", "payload"), Test(("as_of_date", *KPI_KEY), "unique")],
    "kpi_definitions": [
        *not_null("kpi_id", "kpi_code"),
        Test(("kpi_id",), "unique"),
        Test(("kpi_code",), "unique"),
        Test(("format",), "accepted_values", ("currency", "percent", "number")),
        Test(("target_direction",), "accepted_values", ("up", "down")),
    ],
    "zip_ruca": [
        *not_null("zip_code", "state", "primary_ruca", "secondary_ruca"),
        Test(("primary_ruca",), "accepted_values", tuple(range(1, 11))),
    ],
}


def publish_if_passing(table: VersionedTable, df: DataFrame, tests: list[Test]) -> dict[str, int]:
    """Write the next version of ``table``; make it current if no test fails. Returns failures by test."""
    seen = Observation()
    row_tests = [t for t in tests if t.kind != "unique"]
    observed = df.observe(seen, *[F.count_if(t.fails()).alias(t.name) for t in row_tests]) if row_tests else df
    path = table.write(observed)
    failures = dict(seen.get) if row_tests else {}
    written = table.spark.read.parquet(path)
    failures |= {t.name: t.repeated(written) for t in tests if t.kind == "unique"}
    if not any(failures.values()):
        table.publish(path)
    return failures


def tested_publish(spark, folder):
    """Publish the KPI tables and lookups that pass their tests; a row per test says how it went."""
    w, rows = Warehouse(spark, folder), []
    facts = materialize(kpi.kpi_daily(w.daily_revenue(DEFAULT_AS_OF), w.table("kpi_definitions")))
    dashboard = materialize(kpi.kpi_dashboard(facts, DEFAULT_AS_OF, w.settings))
    payload = kpi.kpi_payload(dashboard).withColumnsRenamed({"as_of_date": "d", "kpi_id": "k", "entity_id": "e"})
    same = [F.col(a).eqNullSafe(F.col(b)) for a, b in (("as_of_date", "d"), ("kpi_id", "k"), ("entity_id", "e"))]
    tables = {
        "kpi_daily": facts,
        "kpi_dashboard": dashboard.join(payload, same, "left").drop("d", "k", "e"),
        "kpi_definitions": w.table("kpi_definitions"),
        "zip_ruca": w.table("zip_ruca"),
    }
    root = new_table_path(spark, "published")
    for name, df in tables.items():
        failures = publish_if_passing(VersionedTable(spark, f"{root}/{name}"), df, TESTS[name])
        passed = not any(failures.values())
        rows += [(name, test.name, failures[test.name], failures[test.name] == 0, passed) for test in TESTS[name]]
    return spark.createDataFrame(
        rows, "table_name string, test_name string, failures bigint, passed boolean, published boolean"
    )
