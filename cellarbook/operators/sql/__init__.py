"""Independent SQL statements of what some jobs return.

Each ``<query>.sql`` file states a job's result in plain SQL over the landed
tables (registered as views under their table names). The tests run them
with DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    """The SQL text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
