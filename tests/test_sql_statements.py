"""Spark jobs agree with independent SQL statements run by DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from cellarbook.operators.sql import available, statement
from cellarbook.plans import jobs
from compare import duckdb_rows, spark_rows

TABLES = [
    "order_feed", "customer_feed", "membership_feed", "product_feed", "guest_feed", "reservation_feed",
    "case_sizes", "experience_attribution", "zip_ruca", "charge_account_map", "kpi_definitions", "export_ledger",
]


@pytest.fixture(scope="module")
def con(sf001):
    c = duckdb.connect()
    c.execute("set timezone = 'UTC'")
    for t in TABLES:
        c.execute(f"create view {t} as select * from read_parquet('{sf001}/{t}.parquet')")
    yield c
    c.close()


@pytest.mark.parametrize("name", available())
def test_job_matches_sql(spark, sf001, con, name):
    result = getattr(jobs, name)(spark, sf001)
    columns = result.columns
    assert spark_rows(result, columns) == duckdb_rows(con, statement(name), columns)
