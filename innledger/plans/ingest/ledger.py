"""Working tables: the exported base tables plus every batch ingested since.

The base tables are never copied or modified. Each batch atomically commits its accepted, log and
quarantined rows to a journal, making them visible to later batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce
from pyspark.sql.types import StructField, StructType

from innledger.operators.narrowing import prefilter_by_key, get_new_records
from innledger.operators.numbering import fill_missing_keys
from innledger.operators.validation import check_key_uniqueness
from innledger.plans.ingest.verdicts import (
    ACCEPTED,
    REASON_COLUMNS,
    InsertRejectedError,
    is_accepted,
    apply_checks,
    quarantine_table_name,
    statements_table_name,
)
from innledger.schema import (
    DATABASE_TABLES,
    EXPORT_BY_TABLE,
    ID,
    LOG,
    REQUEST_SCHEMA_BY_TABLE,
    REVIEWS,
    TABLES,
    TEXT,
    Table,
)
from innledger.sources import files
from innledger.sources.catalog import Database
from innledger.sources.journal import Journal
from innledger.sources.tables import (
    Source,
    Tables,
    conform_columns,
    empty_table,
    open_tables,
)
from innledger.sources.workspace import materialize, run_concurrently

OnError = Literal["quarantine", "raise"]
# Takes the working tables and a batch of requests, and returns the tables to append.
InsertHandler = Callable[[Tables, DataFrame], Tables]

_STATEMENT_SCHEMA = (
    "statement_id bigint, row_count bigint, status string, failed_seq bigint"
)
_DELIVERED = "_DELIVERED"


class Ledger(Mapping[str, DataFrame]):
    """Mapping of the nine working tables and the source feeds, usable as any report's ``source``.

    A database or ledger source provides every base table. A folder's ``reviews`` are a raw feed, so
    the working reviews start empty; with ``history``, reviews and log are seeded from the export.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: str | None = None,
        history: bool = False,
    ):
        self.source = open_tables(spark, source)
        self.journal = Journal(spark, output)
        self.history = history
        self._largest: dict[Table, tuple[int, int | None]] = {}

    def opening(self, table: Table) -> DataFrame:
        """Return the base rows of ``table``, before any batch is applied."""
        if self.history and table in EXPORT_BY_TABLE:
            return self.source[EXPORT_BY_TABLE[table].name]
        is_feed = table is REVIEWS and not isinstance(self.source, (Database, Ledger))
        if is_feed or (table is LOG and table.name not in self.source):
            return empty_table(self.journal.spark, table.struct)
        return self.source[table.name]

    def __getitem__(self, name: str) -> DataFrame:
        table = TABLES[name]
        if table not in DATABASE_TABLES or not self.journal.commits(name):
            return self.opening(table)
        return self.opening(table).unionByName(self.journal.read(name, table.struct))

    def __contains__(self, name: object) -> bool:
        return TABLES.get(name) in DATABASE_TABLES or name in self.source

    def __iter__(self) -> Iterator[str]:
        return iter(
            dict.fromkeys([*(table.name for table in DATABASE_TABLES), *self.source])
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def largest_id(self, table: Table) -> int | None:
        """Return a working table's maximum key. After the first call, only new commits are read."""
        commits = self.journal.commits(table.name)
        if table in self._largest:
            scanned_commit_count, cached_max_id = self._largest[table]
            df = self.journal.read_commits(
                commits[scanned_commit_count:], table.name, table.struct
            )
        else:
            cached_max_id, df = None, self[table.name]
        source_max_id = (
            self.source.largest_id(table) if isinstance(self.source, Ledger) else None
        )
        max_id = _max_non_null(
            df.agg(F.max(table.key)).first()[0], cached_max_id, source_max_id
        )
        self._largest[table] = len(commits), max_id
        return max_id

    def undecided(self, table: Table, requests: DataFrame) -> DataFrame:
        """Return the deduplicated requests for ``table`` that no batch has processed yet."""
        seq_schema = StructType([StructField("seq", ID)])
        table_names = (table.name, quarantine_table_name(table))
        accepted, rejected = (
            self.journal.read(name, seq_schema) for name in table_names
        )
        return get_new_records(
            conform_requests(table, requests), accepted.union(rejected), "seq"
        )

    def decide(
        self, table: Table, handler: InsertHandler, requests: DataFrame
    ) -> Tables:
        """Return the tables that ``requests`` would write, given the current ledger state.

        Redelivered rows are processed only once, whether in this batch or a later one.
        """
        return handler(self, self.undecided(table, requests))

    def insert(
        self,
        table: Table,
        handler: InsertHandler,
        batch: str,
        requests: DataFrame | None = None,
        on_error: OnError = "quarantine",
    ) -> None:
        """Process and commit the new rows in ``requests`` (default: the table's whole feed).

        Batch names can be reused: newly arrived rows are appended under the same name, and if there
        are none, nothing is written. With ``on_error="raise"`` the first rejected row raises
        :class:`InsertRejectedError` and nothing is written.
        """
        if on_error not in ("quarantine", "raise"):
            raise ValueError(f"on_error is 'quarantine' or 'raise', not {on_error!r}")
        requests = (
            self.source[REQUEST_SCHEMA_BY_TABLE[table].name]
            if requests is None
            else requests
        )
        with self.journal.writing():
            if (
                batch in self.journal.batches()
                and self.undecided(table, requests).isEmpty()
            ):
                return
            tables = self.decide(table, handler, requests)
            if on_error == "raise":
                rejected = tables[quarantine_table_name(table)].select(
                    "seq", *REASON_COLUMNS
                )
                if first_rejected := rejected.orderBy("seq").first():
                    raise InsertRejectedError(*first_rejected)
            self.journal.commit(batch, tables)

    def accepted(self, table: Table, batch: str | None = None) -> DataFrame:
        """Return the rows appended to ``table``, each with the ``seq`` of its request."""
        schema = StructType([StructField("seq", ID), *table.struct])
        return self.journal.read(table.name, schema, batch)

    def refused(self, table: Table, batch: str | None = None) -> DataFrame:
        """Return the quarantined requests for ``table`` with their rejection reasons."""
        reason_fields = [StructField(name, TEXT) for name in REASON_COLUMNS]
        schema = StructType([*REQUEST_SCHEMA_BY_TABLE[table].struct, *reason_fields])
        return self.journal.read(quarantine_table_name(table), schema, batch)

    def verdicts(self, table: Table, batch: str | None = None) -> DataFrame:
        """Return each request's ``seq``, status and reason, plus the stored columns if accepted."""
        rejected = self.refused(table, batch).select("seq", *REASON_COLUMNS)
        results = self.accepted(table, batch).unionByName(
            rejected, allowMissingColumns=True
        )
        return results.fillna({"status": ACCEPTED})

    def statements(
        self, table: Table, batch: str | None = None, *measures: str
    ) -> DataFrame:
        """Return the outcome of each atomic statement; ``measures`` is the DDL of extra columns."""
        schema = StructType.fromDDL(", ".join([_STATEMENT_SCHEMA, *measures]))
        return self.journal.read(statements_table_name(table), schema, batch)


class DatabaseLedger(Ledger):
    """Ledger that inserts validated rows into catalog tables, visible to SQL queries and views.

    A batch is first committed to a journal in the database's folder, and then appended to its
    tables. If that is interrupted, the next insert appends the missing rows before its own batch.
    """

    def __init__(self, database: Database):
        super().__init__(database.spark, database, f"{database.folder}/ingested")
        self.database = database

    def __getitem__(self, name: str) -> DataFrame:
        return self.database[name]

    def largest_id(self, table: Table) -> int | None:
        """Return a table's maximum key. Not cached, since rows can also be inserted through SQL."""
        return largest_id(self.database, table)

    def insert(
        self,
        table: Table,
        handler: InsertHandler,
        batch: str,
        requests: DataFrame,
        on_error: OnError = "quarantine",
    ) -> None:
        """Run :meth:`Ledger.insert`, then append the accepted rows to the database."""
        with self.journal.writing():
            self._deliver()
            super().insert(table, handler, batch, requests, on_error)
            self._deliver()

    def _deliver(self) -> None:
        spark = self.database.spark

        def append_missing_rows(commit: str, table: Table) -> None:
            committed_rows = self.journal.read_commits(
                [commit], table.name, table.struct
            )
            existing_keys = prefilter_by_key(
                self[table.name].select(table.key), committed_rows, table.key
            )
            missing_rows = materialize(
                committed_rows.join(existing_keys, table.key, "left_anti")
            )
            self.database.insert_rows(table.name, missing_rows)

        for commit, table_names in list(self.journal.contents().items())[-1:]:
            if not files.exists(spark, f"{commit}/{_DELIVERED}"):
                affected_tables = [
                    table for table in DATABASE_TABLES if table.name in table_names
                ]
                run_concurrently(
                    spark,
                    [
                        partial(append_missing_rows, commit, table)
                        for table in affected_tables
                    ],
                )
                files.touch(spark, f"{commit}/{_DELIVERED}")


def _max_non_null(*numbers: int | None) -> int | None:
    return max((number for number in numbers if number is not None), default=None)


def conform_requests(table: Table, df: DataFrame) -> DataFrame:
    """Conform a batch to the request schema for ``table``, filling missing columns with null.

    For reviews, a null ``seq`` falls back to the review id.
    """
    df = conform_columns(df, REQUEST_SCHEMA_BY_TABLE[table])
    return df.withColumn("seq", coalesce("seq", table.key)) if table is REVIEWS else df


def largest_id(db: Tables, table: Table) -> int | None:
    """Return a table's maximum key, or None if the table is empty."""
    if isinstance(db, Ledger):
        return db.largest_id(table)
    return db[table.name].agg(F.max(table.key)).first()[0]


def resolve_primary_keys(
    db: Tables, table: Table, validated: DataFrame, reserved_from: int | None = None
) -> DataFrame:
    """Reject duplicate supplied keys and assign sequential keys to accepted rows without one.

    Generated keys are at least ``reserved_from``, to avoid collisions with keys that senders
    will supply in later batches.
    """
    df, unique_key_check = check_key_uniqueness(
        validated, db[table.name], table.key, is_accepted()
    )
    tasks = partial(materialize, apply_checks(df, [unique_key_check])), partial(
        largest_id, db, table
    )
    processed, max_id = run_concurrently(df.sparkSession, tasks)
    id_offset = _max_non_null(
        max_id, None if reserved_from is None else reserved_from - 1
    )
    return fill_missing_keys(
        processed, None, table.key, where=is_accepted(), above=id_offset
    )
