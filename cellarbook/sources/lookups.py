"""Hand-kept lookup files: CSV with a header line, often saved with a byte-order mark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellarbook.sources.store import VersionedTable


def read_lookup(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One lookup file in the declared column order and types.

    Text stays as written: leading zeros, white space, quotes and line breaks
    survive. An empty unquoted field is NULL. Values may span lines, so a file
    is read by one task; lookups are small.
    """
    return spark.read.csv(
        path, schema=schema, header=True, multiLine=True, encoding="UTF-8", quote='"', escape='"',
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, mode="FAILFAST",
    )


def load_lookup(table: VersionedTable, path: str, schema: StructType) -> DataFrame:
    """Replace a lookup table whole by the content of its file."""
    table.commit(read_lookup(table.spark, path, schema))
    return table.read()


def lookup_values(lookup: DataFrame, name: str) -> DataFrame:
    """A lookup in long form: one row per row and column, values as text."""
    key = F.col(lookup.columns[0]).cast("string")
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in lookup.columns
    ])
    return lookup.select(F.lit(name).alias("lookup"), key.alias("row_key"), F.inline(cells))
