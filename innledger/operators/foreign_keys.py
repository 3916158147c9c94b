"""Unpivot the nine foreign keys into one relation so a job can process them with a single join.

Throughout this module, ``parent_table`` and ``key`` identify a parent row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct

from innledger.schema import (
    CHILD_TABLES,
    DATABASE_TABLES,
    PARENT_TABLES,
    REVIEWS,
    Table,
    get_parent_tables,
)
from innledger.sources.tables import Tables, union_all


def get_parent_keys(db: Tables) -> DataFrame:
    """Return ``parent_table`` and ``key`` for every parent row."""
    return union_all(
        db[p.name].select(lit(p.name).alias("parent_table"), col(p.key).alias("key"))
        for p in PARENT_TABLES
    )


def filter_by_parent_keys(df: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Return rows that match ``parent_keys``. A small key set is applied during the scan."""
    return df.join(
        parent_keys.select("parent_table", "key"), ["parent_table", "key"], "left_semi"
    )


def unpivot_keys(parents: Iterable[Table]) -> Column:
    """Return a generator that emits one ``(parent_table, key)`` row per key column of ``parents``."""
    key_structs = [
        struct(lit(parent.name).alias("parent_table"), col(parent.key).alias("key"))
        for parent in parents
    ]
    return inline(array(*key_structs))


def get_foreign_key_references(
    db: Tables, parents: Sequence[Table] = PARENT_TABLES
) -> DataFrame:
    """Return ``table_name``, ``row_key``, ``parent_table`` and ``key`` per non-null foreign key value.

    Reviews delivered more than once are deduplicated.
    """
    references = []
    for child in CHILD_TABLES:
        if targets := [
            parent for parent in get_parent_tables(child) if parent in parents
        ]:
            df = db[child.name].select(child.key, *[parent.key for parent in targets])
            df = df.distinct() if child is REVIEWS else df
            id_cols = [
                lit(child.name).alias("table_name"),
                col(child.key).alias("row_key"),
            ]
            references.append(df.select(*id_cols, unpivot_keys(targets)))
    return union_all(references).dropna(subset=["key"])


def count_child_rows(
    db: Tables, parent_keys: DataFrame, parents: Sequence[Table] = PARENT_TABLES
) -> DataFrame:
    """Count the rows that reference each of ``parent_keys``, as ``child_rows``."""
    references = filter_by_parent_keys(
        get_foreign_key_references(db, parents), parent_keys
    )
    return references.groupBy("parent_table", "key").agg(count("*").alias("child_rows"))


def cascade_key_changes(
    db: Tables, changes: Mapping[Table, DataFrame]
) -> dict[str, DataFrame]:
    """Apply all key changes simultaneously and return every table with an affected key column.

    ``changes`` maps each parent to two columns: the old key, which must be unique, and the new key.
    """
    updated_tables = {}
    for table in DATABASE_TABLES:
        if parents := [parent for parent in changes if parent.key in table.columns]:
            df = db[table.name].distinct() if table is REVIEWS else db[table.name]
            for parent in parents:
                df = df.join(
                    changes[parent].toDF(parent.key, "_new"), parent.key, "left"
                )
                df = df.withColumn(parent.key, coalesce("_new", parent.key)).drop(
                    "_new"
                )
            updated_tables[table.name] = df.select(table.columns)
    return updated_tables
