"""Read and write folders of Parquet tables. Reads always use the declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import partial, reduce
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from innledger.schema import (
    DATABASE_TABLES,
    EXPORT_BY_TABLE,
    MONEY_TOTAL,
    PAYMENTS,
    TABLES,
    Table,
)
from innledger.sources import files
from innledger.sources.workspace import resolve_output_folder, run_concurrently

Tables = Mapping[str, DataFrame]
Source = str | PathLike | Tables


def table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


class ParquetFolder(Mapping[str, DataFrame]):
    """A mapping of the tables stored in a folder as ``<name>.parquet`` files or directories.

    Payment amounts stored as the wider ``MONEY_TOTAL`` type, e.g. by a rebuild, keep that type.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        table = TABLES[name]
        path = table_path(self.folder, name)
        wide_amount_field = f"amount ({MONEY_TOTAL.simpleString().upper()})"
        if table is PAYMENTS and wide_amount_field in files.read_parquet_schema(
            self.spark, path
        ):
            table = table.with_type("amount", MONEY_TOTAL)
        return self.spark.read.schema(table.struct).parquet(path)

    def __contains__(self, name: object) -> bool:
        return name in TABLES and files.exists(
            self.spark, table_path(self.folder, name)
        )

    def __iter__(self) -> Iterator[str]:
        return (name for name in TABLES if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Return the tables in ``source``, which is a Parquet folder or a mapping of DataFrames."""
    return source if isinstance(source, Mapping) else ParquetFolder(spark, str(source))


def get_exported_tables(db: Tables) -> dict[str, DataFrame]:
    """Return an export's tables, including its reviews and log, keyed by database table name."""
    export_names = {
        table.name: EXPORT_BY_TABLE.get(table, table).name for table in DATABASE_TABLES
    }
    return {
        name: db[export_name]
        for name, export_name in export_names.items()
        if export_name in db
    }


def write_tables(spark: SparkSession, output: str | None, tables: Tables) -> Tables:
    """Write tables to a folder and return them as read back.

    Fails if a table already exists, so a job can never overwrite its own input.
    """
    folder = resolve_output_folder(spark, output)
    paths = {name: table_path(folder, name) for name in tables}
    run_concurrently(
        spark, [partial(tables[name].write.parquet, paths[name]) for name in tables]
    )
    return {
        name: spark.read.schema(tables[name].schema).parquet(paths[name])
        for name in tables
    }


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any plan."""
    columns = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    ]
    return spark.sql(f"SELECT {', '.join(columns)} WHERE false")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def conform_columns(df: DataFrame, table: Table) -> DataFrame:
    """Cast ``df`` to the schema of ``table`` by column name, filling missing columns with null."""
    if df.schema == table.struct:
        return df
    input_columns = {name.lower() for name in df.columns}
    if unknown_columns := sorted(input_columns - set(table.columns)):
        raise ValueError(f"{table.name} has no column {', '.join(unknown_columns)}")
    columns = [
        (col(f.name) if f.name in input_columns else lit(None))
        .cast(f.type)
        .alias(f.name)
        for f in table.fields
    ]
    return df.select(columns)
