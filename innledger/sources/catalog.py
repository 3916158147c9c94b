"""Expose the hotel's tables as a Spark catalog database that can be queried with SQL."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from innledger.schema import DATABASE_TABLES, Table
from innledger.sources import files
from innledger.sources.tables import ParquetFolder, conform_columns, table_path
from innledger.sources.workspace import (
    resolve_output_folder,
    new_owned_folder,
    delete_if_owned,
)

_MANAGED_SUFFIX = "/_managed"
_BUCKET_KEYS = {
    "customers": "customer_id",
    "reservations": "reservation_id",
    "payments": "reservation_id",
    "reviews": "reservation_id",
}


class Database(Mapping[str, DataFrame]):
    """A catalog database whose tables are stored in a dedicated folder under ``output``.

    The folder can also be passed to any job as its ``source``. If ``name`` is omitted, a unique
    name is generated, which is useful for trial runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str | None = None,
        output: str | None = None,
        tables: Iterable[Table] = DATABASE_TABLES,
    ):
        name = name or f"innledger_{uuid4().hex[:12]}"
        if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
            raise ValueError(f"Not a database name: {name!r}")
        self.spark = spark
        self.name = name
        self.tables = {table.name: table for table in tables}
        self._output = resolve_output_folder(spark, output)
        self.folder = self._present_folder() or self._fresh_folder()

    def _present_folder(self) -> str | None:
        if not self.spark.catalog.databaseExists(self.name):
            return None
        location = unquote(self.spark.catalog.getDatabase(self.name).locationUri)
        folder = files.qualify_path(self.spark, location.removesuffix(_MANAGED_SUFFIX))
        return folder if location.endswith(_MANAGED_SUFFIX) else None

    def _fresh_folder(self) -> str:
        return new_owned_folder(self.spark, self._output, f"{self.name}-")

    def _location(self, path: str) -> str:
        """Return the fully qualified ``path`` as a SQL string literal.

        The catalog would resolve a relative path against its warehouse directory.
        """
        escaped = (
            files.qualify_path(self.spark, path)
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        return f"'{escaped}'"

    def qualified(self, table: str) -> str:
        """Return the quoted, database-qualified name of a table or view."""
        return f"`{self.name}`.`{table}`"

    def reset(self) -> None:
        """Drop the database with all its tables and views, if it exists, and recreate it empty.

        The old folder is deleted only if this application created it. Files from an earlier
        application remain in place, since the tables are external.
        """
        self.spark.sql(f"DROP DATABASE IF EXISTS `{self.name}` CASCADE")
        delete_if_owned(self.spark, self.folder)
        self.folder = self._fresh_folder()
        self.create()

    def create(self) -> None:
        """Create the database if it does not exist."""
        location = self._location(self.folder + _MANAGED_SUFFIX)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {location}"
        )

    def create_tables(self, buckets: int | None = None) -> None:
        """Create any missing declared tables as empty tables; existing tables are unchanged.

        If ``buckets`` is set, the large tables are bucketed by their join key, so reports that
        read them through the catalog avoid their largest shuffles.
        """
        for name in self.tables:
            bucket_key = _BUCKET_KEYS.get(name)
            bucket_clause = (
                f"CLUSTERED BY ({bucket_key}) INTO {buckets:d} BUCKETS"
                if bucket_key and buckets
                else ""
            )
            location = self._location(table_path(self.folder, name))
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} "
                f"({self.tables[name].struct.toDDL()}) USING parquet {bucket_clause} LOCATION {location}"
            )

    def attach_tables(self, folder: ParquetFolder) -> None:
        """Create a read-only view over the files in ``folder`` for each missing table it contains."""
        for name in filter(folder.__contains__, self.tables):
            path = files.qualify_path(
                self.spark, table_path(folder.folder, name)
            ).replace("`", "``")
            columns = ", ".join(
                f"CAST({c} AS {dtype}) AS {c}" for c, dtype in folder[name].dtypes
            )
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self.qualified(name)} "
                f"AS SELECT {columns} FROM parquet.`{path}`"
            )

    def insert_rows(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to ``table``, matching columns by name and skipping ingest validation."""
        conform_columns(df, self.tables[table]).write.insertInto(self.qualified(table))

    def create_view(self, view: str, query: str) -> None:
        """Create or replace a view. Its query is re-evaluated on every read."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {query}")

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(self.tables[table].name))

    def __contains__(self, table: object) -> bool:
        return table in self.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)
