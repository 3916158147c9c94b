"""Delete parent rows and update their keys while preserving referential integrity.

Each job leaves its source unchanged and atomically publishes the modified tables to ``output``.
Read them with :func:`innledger.sources.journal.read_published_tables`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from innledger.functions.money import coalesce_zero
from innledger.operators.foreign_keys import (
    cascade_key_changes,
    get_foreign_key_references,
    count_child_rows,
    filter_by_parent_keys,
    get_parent_keys,
    unpivot_keys,
)
from innledger.operators.key_replay import replay_changes
from innledger.schema import CUSTOMERS, PARENT_TABLES, Table
from innledger.sources.journal import Journal
from innledger.sources.tables import Source, Tables, open_tables
from innledger.sources.workspace import materialize

_PARENT_KEY_COLUMNS = ["parent_table", "key"]


def _requests(db: Tables, change_kind: str) -> DataFrame:
    return db["key_changes"].filter(col("change_kind") == change_kind)


def _matches_parent_table(parent: Table) -> Column:
    return col("parent_table") == parent.name


def delete_restrict(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Delete the requested parent rows unless a child row references them (ON DELETE RESTRICT).

    All requests are evaluated against the input tables, so one delete never unblocks another.
    """
    db = open_tables(spark, source)
    child_count = coalesce_zero("child_rows")
    status = (
        when(col("stored").isNull(), "missing")
        .when(child_count > 0, "blocked")
        .otherwise("deleted")
    )
    requested_keys = materialize(
        _requests(db, "delete").select(unpivot_keys(PARENT_TABLES)).dropna().distinct()
    )
    existing_keys = filter_by_parent_keys(
        get_parent_keys(db), requested_keys
    ).withColumn("stored", lit(True))
    checked = materialize(
        requested_keys.join(existing_keys, _PARENT_KEY_COLUMNS, "left")
        .join(count_child_rows(db, requested_keys), _PARENT_KEY_COLUMNS, "left")
        .select(
            *_PARENT_KEY_COLUMNS,
            status.alias("status"),
            child_count.alias("child_rows"),
        )
    )

    def apply_deletes(parent: Table) -> DataFrame:
        deleted = checked.filter(
            _matches_parent_table(parent) & (col("status") == "deleted")
        )
        return db[parent.name].join(
            deleted.select("key").toDF(parent.key), parent.key, "left_anti"
        )

    outcomes = checked.withColumnsRenamed(
        {"parent_table": "table_name", "key": "row_key"}
    )
    tables = {parent.name: apply_deletes(parent) for parent in PARENT_TABLES}
    tables["blocked_deletes"] = outcomes.filter(col("status") == "blocked")
    Journal(spark, output).commit("deletes", tables)
    return outcomes


def _validate_key_changes(db: Tables) -> DataFrame:
    """Return each requested key change with its rejection reason in ``refusal`` (null if valid)."""
    request_structs = [
        struct(
            lit(parent.name).alias("parent_table"),
            lit(parent.key).alias("column_name"),
            col(parent.key).alias("key"),
            col(f"new_{parent.key}").alias("new_key"),
        )
        for parent in PARENT_TABLES
    ]
    requests = (
        _requests(db, "rekey").select("seq", inline(array(*request_structs))).dropna()
    )
    old_and_new_keys = explode(array("key", "new_key")).alias("key")
    requested_keys = materialize(requests.select("parent_table", old_and_new_keys))
    existing_keys = filter_by_parent_keys(
        get_parent_keys(db), requested_keys
    ).withColumn("found", lit(True))
    old_key_missing = col("found").isNull()
    new_key_exists = col("taken")
    rejection_reason = when(old_key_missing, "old_key_missing").when(
        new_key_exists, "new_key_taken"
    )
    requests = materialize(
        requests.distinct()
        .join(existing_keys, _PARENT_KEY_COLUMNS, "left")
        .join(
            existing_keys.toDF("parent_table", "new_key", "taken"),
            ["parent_table", "new_key"],
            "left",
        )
        .select(
            "seq",
            *_PARENT_KEY_COLUMNS,
            "column_name",
            "new_key",
            rejection_reason.alias("refusal"),
        )
    )
    accepted = (
        requests.filter(col("refusal").isNull())
        .groupBy(*_PARENT_KEY_COLUMNS)
        .agg(F.min("seq").alias("seq"), min_by("new_key", "seq").alias("new_key"))
        .groupBy("parent_table", "new_key")
        .agg(F.min("seq").alias("seq"), lit(True).alias("kept"))
    )
    return (
        requests.join(accepted, ["parent_table", "new_key", "seq"], "left")
        .withColumn(
            "refusal", coalesce("refusal", when(col("kept").isNull(), "superseded"))
        )
        .drop("kept")
    )


def _require_unique_keys(applied: DataFrame, tables: Tables) -> None:
    """Raise if a new key is duplicated. Other keys are skipped, as changes cannot duplicate them."""
    new_keys = filter_by_parent_keys(
        get_parent_keys(tables), applied.withColumn("key", col("new_key"))
    )
    if (
        duplicate := new_keys.groupBy(*_PARENT_KEY_COLUMNS)
        .count()
        .filter(col("count") > 1)
        .first()
    ):
        raise ValueError(
            f"Key {duplicate.key} occurs more than once in {duplicate.parent_table}"
        )


def update_cascade(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Update parent keys, cascade to their foreign keys, and return one row per changed value.

    The old key must exist and the new key must not. Conflicts are resolved by keeping the earliest
    request per old key, then per new key. All changes apply simultaneously, without chaining.
    """
    db = open_tables(spark, source)
    requests = materialize(_validate_key_changes(db))
    applied = requests.filter(col("refusal").isNull())
    tables = cascade_key_changes(
        db,
        {
            p: applied.filter(_matches_parent_table(p)).select("key", "new_key")
            for p in PARENT_TABLES
        },
    )
    tables["refused_rekeys"] = requests.filter(col("refusal").isNotNull())
    Journal(spark, output).commit(
        "rekeys", tables, partial(_require_unique_keys, applied)
    )

    parent_row_columns = {"table_name": col("parent_table"), "row_key": col("key")}
    changes = applied.withColumns(parent_row_columns).unionByName(
        get_foreign_key_references(db).join(applied, _PARENT_KEY_COLUMNS)
    )
    return changes.select(
        "table_name",
        "row_key",
        "column_name",
        col("key").alias("old_value"),
        col("new_key").alias("new_value"),
    )


def replay_key_changes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply customer key changes sequentially, handling chains, swaps and reused ids.

    Writes the customers and their reservations, payments and reviews with the final ids, and
    returns each customer whose id changed at least once.
    """
    db = open_tables(spark, source)
    history = (
        _requests(db, "rekey").select("seq", "customer_id", "new_customer_id").dropna()
    )
    changes = history.distinct().toDF("seq", "old_key", "new_key")
    id_mapping = materialize(
        replay_changes(db["customers"].select("customer_id"), changes)
    )
    tables = cascade_key_changes(
        db, {CUSTOMERS: id_mapping.select("original_id", "final_id")}
    )
    Journal(spark, output).commit("replay", tables)
    original_keys = id_mapping.select(lit(CUSTOMERS.name), "original_id").toDF(
        *_PARENT_KEY_COLUMNS
    )
    counts = count_child_rows(db, original_keys, [CUSTOMERS])
    child_counts = counts.select(col("key").alias("original_id"), "child_rows")
    return id_mapping.join(child_counts, "original_id", "left").fillna(
        {"child_rows": 0}
    )
