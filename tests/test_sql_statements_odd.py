"""Spark jobs agree with the independent SQL statements on the odd sample too.

The odd sample repeats rows and keys and leaves values null, so this pins the
tie rules and null handling that the regular samples rarely exercise.
"""

from __future__ import annotations

import duckdb
import pytest

from cellarbook.operators.sql import available, statement
from cellarbook.plans import jobs
from compare import duckdb_rows, spark_rows
from test_sql_statements import TABLES


@pytest.fixture(scope="module")
def odd(data_dir) -> str:
    return str(data_dir / "odd")


@pytest.fixture(scope="module")
def con(odd):
    c = duckdb.connect()
    c.execute("set timezone = 'UTC'")
    for t in TABLES:
        c.execute(f"create view {t} as select * from read_parquet('{odd}/{t}.parquet')")
    yield c
    c.close()


@pytest.mark.parametrize("name", available())
def test_job_matches_sql_on_odd_rows(spark, odd, con, name):
    result = getattr(jobs, name)(spark, odd)
    columns = result.columns
    assert spark_rows(result, columns) == duckdb_rows(con, statement(name), columns)
