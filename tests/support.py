"""Test helpers to convert and compare rows across Python, Parquet, Spark and DuckDB."""

import re
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from innledger.schema import LOG, PRICE_LIST_REQUESTS, TABLES

INPUT_TABLES = [
    t for t in TABLES.values() if t not in (LOG, *PRICE_LIST_REQUESTS.values())
]

# Matches plans with joins that lack a join key, row-at-a-time Python UDFs or unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|Window.*\n.*Sort.*\n.*SinglePartition"
)

# Single-row price lists that add up to 100 per night.
ONE_ROOM = {
    "rooms": [
        dict(room_id=1, room_number=1, room_type="Attic", price_per_night=Decimal(80))
    ],
    "services": [dict(service_id=1, service_name="Tea", price=Decimal("15.50"))],
    "reservationitems": [
        dict(reservation_item_id=1, reservation_item_name="Map", price=Decimal("4.50"))
    ],
    "payment_type": [dict(paymenttype_id=1, paymenttype_name="Cash")],
}


def write_hotel(source_dir, tables):
    """Write lists of dicts as Parquet input tables; omitted tables are written empty."""
    Path(source_dir).mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        arrow_table = pa.Table.from_pylist(
            tables.get(table.name, []), to_arrow_schema(table.struct)
        )
        pq.write_table(arrow_table, f"{source_dir}/{table.name}.parquet")
    return str(source_dir)


def read_table(source_dir, name):
    return pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()


def read_hotel(source_dir):
    return {table.name: read_table(source_dir, table.name) for table in INPUT_TABLES}


def create_df(spark, rows, schema_ddl):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_tuples(df):
    """Collect a DataFrame as a list of tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def run_sql(source_dir, query):
    """Run a DuckDB query on the tables in ``source_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{source_dir}/{table.name}.parquet").create_view(
                table.name
            )
        result = connection.sql(query)
        return result.columns, result.fetchall()


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row):
    return [(v is None, 0 if v is None or isinstance(v, float) else v) for v in row]


def assert_same_rows(result, expected):
    """Assert that DataFrames or iterables of tuples match in any order, with a float tolerance."""
    actual, expected = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (result, expected)
    )
    approx_expected = [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
            for v in row
        )
        for row in expected
    ]
    mismatches = [pair for pair in zip(actual, approx_expected) if pair[0] != pair[1]]
    assert len(actual) == len(expected) and not mismatches, (
        len(actual),
        len(expected),
        mismatches[:3],
    )
