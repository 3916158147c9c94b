"""Import requests from CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innledger.schema import TABLES
from innledger.sources.csv_files import read_csv
from innledger.sources.tables import write_tables


def import_request_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    table: str = "reservation_requests",
) -> DataFrame:
    """Load a folder of CSV files into a typed table, matching columns by header name.

    A date without a time is parsed as midnight. Invalid dates and numbers are neither nulled
    nor rolled over: the row is written to ``<table>_malformed`` with its original text.
    """
    parsed, malformed = read_csv(spark, str(source), TABLES[table])
    return write_tables(
        spark, output, {table: parsed, f"{table}_malformed": malformed}
    )[table]
