"""Atomic batch commits across multiple Parquet tables.

Parquet has no multi-table transactions, but a reservation must never be visible without its log
row. Each batch attempt therefore writes all its tables to a separate folder and then adds a
commit marker. Readers only see committed folders, so failed attempts are ignored and nothing is
overwritten. A journal supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from posixpath import basename

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from innledger.sources import files
from innledger.sources.tables import Tables, empty_table, table_path, write_tables
from innledger.sources.workspace import (
    materialize,
    resolve_output_folder,
    new_owned_folder,
    scratch_scope,
)

_COMMIT_MARKER = "_COMMITTED"
_MERGED_FROM = "-merged-from-"


class Journal:
    """A commit log stored as one ``<number>.<batch>.<attempt>`` subfolder per batch attempt.

    Every ``merge_every`` batches, the appended rows are also written as one merged table, and
    merged tables are merged in turn. A read therefore opens a logarithmic number of folders.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, merge_every: int = 16
    ):
        self.spark = spark
        self.folder = resolve_output_folder(spark, folder)
        self.merge_every = merge_every
        self._finished: dict[str, set[str]] = {}
        self._appended: set[str] = set()
        self._writing = False

    def contents(self) -> dict[str, set[str]]:
        """Return the table names in each commit, oldest first. Listings are cached per commit."""
        if not self._writing:
            tables_by_commit = {}
            for attempt in files.children(self.spark, self.folder):
                if attempt in self._finished:
                    tables_by_commit[attempt] = self._finished[attempt]
                elif files.exists(self.spark, f"{attempt}/{_COMMIT_MARKER}"):
                    names = map(basename, files.children(self.spark, attempt))
                    tables_by_commit[attempt] = {
                        n.removesuffix(".parquet") for n in names if n[0] != "_"
                    }
            self._finished = tables_by_commit
        return self._finished

    def commits(self, table: str | None = None) -> list[str]:
        """Return the commit folders, oldest first, optionally only those that wrote ``table``."""
        return [
            commit
            for commit, names in self.contents().items()
            if table in (None, *names)
        ]

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [_parse_batch_name(commit) for commit in self.commits()]

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Scope a batch write: list the journal once on entry and release scratch space on exit."""
        self.contents()
        was_writing, self._writing = self._writing, True
        try:
            with scratch_scope(self.spark):
                yield
        finally:
            self._writing = was_writing

    def stage(self, batch_name: str, tables: Tables) -> tuple[str, Tables]:
        """Write tables without committing them. Return the folder and the tables as read back."""
        if not re.fullmatch(r"[\w-]+", batch_name):
            raise ValueError(
                f"A batch name holds only letters, digits, - and _: {batch_name!r}"
            )
        commit_number = 1 + max(
            (int(basename(c).split(".")[0]) for c in self.commits()), default=-1
        )
        attempt = new_owned_folder(
            self.spark, self.folder, f"{commit_number:010d}.{batch_name}."
        )
        return attempt, write_tables(
            self.spark, attempt, {**tables, **self._due_merges()}
        )

    def commit(
        self,
        batch_name: str,
        tables: Tables,
        validate: Callable[[Tables], None] | None = None,
    ) -> Tables:
        """Stage the tables of a batch and commit them atomically, unless ``validate`` raises."""
        attempt, staged_tables = self.stage(batch_name, tables)
        if validate:
            validate(staged_tables)
        files.touch(self.spark, f"{attempt}/{_COMMIT_MARKER}")
        self._finished = {**self._finished, attempt: set(staged_tables)}
        return staged_tables

    def apply_once(self, batch_name: str, compute: Callable[[], Tables]) -> None:
        """Commit the tables that ``compute`` returns, unless the batch is already committed."""
        with self.writing():
            if batch_name not in self.batches():
                self.commit(batch_name, compute())

    def read(
        self, table: str, schema: StructType, batch_name: str | None = None
    ) -> DataFrame:
        """Read the committed rows appended to ``table``, optionally filtered by batch name."""
        if batch_name is not None:
            batch_commits = [
                commit
                for commit in self.commits(table)
                if _parse_batch_name(commit) == batch_name
            ]
            return self.read_commits(batch_commits, table, schema)
        self._appended.add(table)
        return self._read(self._covering(table, since=0), schema)

    def latest(self, table: str, schema: StructType) -> DataFrame:
        """Read the latest snapshot of a table that is always written in full."""
        return self.read_commits(self.commits(table)[-1:], table, schema)

    def read_commits(
        self, commits: Sequence[str], table: str, schema: StructType
    ) -> DataFrame:
        """Read ``table`` from the given commit folders."""
        return self._read([table_path(commit, table) for commit in commits], schema)

    def _read(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _merge_span(self, position: int) -> int:
        """Return how many preceding batches to merge when writing the batch at ``position``."""
        span = 1
        while position and position % (span * self.merge_every) == 0:
            span *= self.merge_every
        return span

    def _covering(self, table: str, since: int) -> list[str]:
        """Return the fewest paths that cover the rows appended from position ``since`` onwards."""
        segments: list[tuple[int, str]] = []
        for position, (commit, names) in enumerate(self.contents().items()):
            for name in names:
                base_table, _, start = name.rpartition(_MERGED_FROM)
                if base_table == table:
                    segments = [
                        segment for segment in segments if segment[0] < int(start)
                    ]
                    segments.append((int(start), table_path(commit, name)))
            if table in names:
                segments.append((position, table_path(commit, table)))
        return [path for start, path in segments if start >= since]

    def _due_merges(self) -> Tables:
        position = len(self.contents())
        start = position - self._merge_span(position)
        return {
            f"{table}{_MERGED_FROM}{start}": self.spark.read.parquet(
                *paths, mergeSchema=True
            )
            for table in self._appended
            if len(paths := self._covering(table, since=start)) > 1
        }


def read_published_tables(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """Read the latest committed version of each table that maintenance jobs wrote to ``output``."""
    contents = Journal(spark, output).contents().items()
    latest_commits = {table: commit for commit, tables in contents for table in tables}
    return {
        name: spark.read.parquet(table_path(commit, name))
        for name, commit in latest_commits.items()
    }


def _parse_batch_name(commit: str) -> str:
    return basename(commit).split(".")[1]


class KeyedTable:
    """A merge-on-read table in a journal, where each batch writes only its upserts and deletes.

    After ``compact_every`` batches of changes, the table is compacted into a full snapshot. This
    bounds the number of row versions that a reader has to merge.
    """

    def __init__(
        self,
        journal: Journal,
        name: str,
        columns: str,
        keys: list[str],
        compact_every: int = 16,
    ):
        self.journal = journal
        self.name = name
        self.keys = keys
        self.compact_every = compact_every
        self._changes = f"{name}_changes"
        self._stored = StructType.fromDDL(
            f"{columns}, _version bigint, _deleted boolean"
        )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by ``keys_df`` (some or all key columns).

        The filter is applied before versions are merged, so a small batch shuffles few rows.
        """
        versions = self._versions()
        if keys_df is not None:
            versions = versions.join(keys_df, keys_df.columns, "left_semi")
        return self._newest(versions).select(self._stored.names[:-2])

    def accumulated(self, increments: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate ``increments`` with the current rows for its keys and return the result."""
        increments = materialize(increments.groupBy(*self.keys).agg(*aggregates))
        current = self.read(increments.select(self.keys)).select(increments.columns)
        return increments.unionByName(current).groupBy(*self.keys).agg(*aggregates)

    def changed(self, upserts: DataFrame, deletes: DataFrame | None = None) -> Tables:
        """Return the tables to commit for these changes. Keys must be unique across both inputs."""
        changes = upserts.withColumn("_deleted", lit(False))
        if deletes is not None:
            tombstones = deletes.select(*self.keys, lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn("_version", lit(len(self.journal.commits())))
        changes = changes.to(self._stored)
        if len(self._uncompacted()) < self.compact_every:
            return {self._changes: changes}
        return {self.name: self._newest(self._versions().unionByName(changes))}

    def _uncompacted(self) -> list[str]:
        last_compaction = max(self.journal.commits(self.name), default="")
        return [
            commit
            for commit in self.journal.commits(self._changes)
            if commit > last_compaction
        ]

    def _versions(self) -> DataFrame:
        changes = self.journal.read_commits(
            self._uncompacted(), self._changes, self._stored
        )
        return self.journal.latest(self.name, self._stored).unionByName(changes)

    def _newest(self, versions: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.keys).orderBy(desc("_version"))
        ranked = versions.withColumn("_age", row_number().over(newest_first))
        return ranked.filter((col("_age") == 1) & ~col("_deleted")).drop("_age")
