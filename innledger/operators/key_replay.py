"""Replay key changes in order, applying each to the state produced by earlier changes."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, max_by

from innledger.operators.components import connected_components
from innledger.operators.numbering import number_rows_per_group
from innledger.operators.scans import fold_groups
from innledger.operators.skew import (
    MAX_ROWS_PER_TASK,
    all_groups_within_limit,
    join_aggregate,
)
from innledger.sources.workspace import materialize


def replay_changes(
    keys: DataFrame, changes: DataFrame, task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return ``original_id``, ``final_id``, ``change_count`` and ``last_seq`` for each changed key.

    ``keys`` has a single column of keys in use. ``changes`` has ``seq``, ``old_key`` and
    ``new_key``. A change succeeds if, when it is applied, the old key is in use and the new key is not.

    Changes interact only through shared keys, so each connected component is replayed independently.
    A component too large for one task is replayed in batches. Changes that can no longer succeed
    are pruned between batches, which usually splits the component.
    """
    keys = keys.toDF("original_id")
    key_owners = keys.withColumn("key", col("original_id"))
    changes = changes.filter(col("old_key") != col("new_key"))
    applied = None
    while True:
        feasible_changes = materialize(_filter_feasible_changes(changes, key_owners))
        edges = feasible_changes.select("old_key", "new_key").toDF("a", "b")
        components = connected_components(edges, task_rows).withColumnRenamed(
            "node", "old_key"
        )
        grouped = materialize(feasible_changes.join(components, "old_key"))
        if all_groups_within_limit(grouped, ["component"], task_rows):
            return _summarize_key_changes(_replay_groups(grouped, applied))

        numbered = number_rows_per_group(grouped, ["component"], ["seq"], "place")
        applied = materialize(
            _replay_groups(numbered.filter(col("place") <= task_rows), applied)
        )
        changes = numbered.filter(col("place") > task_rows).select(
            "seq", "old_key", "new_key"
        )
        key_owners = keys.join(
            _summarize_key_changes(applied), "original_id", "left"
        ).select("original_id", coalesce("final_id", "original_id").alias("key"))


def _filter_feasible_changes(changes: DataFrame, key_owners: DataFrame) -> DataFrame:
    """Return the changes that may succeed, with the current owners of their old and new keys.

    The old key must be in use or claimed by an earlier change. The new key must be unused or
    released by an earlier change.
    """
    releases = changes.select("old_key", "seq").toDF("key", "left_at")
    claims = changes.select("new_key", "seq").toDF("key", "taken_at")
    events = key_owners.unionByName(releases, allowMissingColumns=True).unionByName(
        claims, allowMissingColumns=True
    )
    states = events.groupBy("key").agg(
        *[F.min(name).alias(name) for name in ("original_id", "taken_at", "left_at")]
    )
    old_key_states = states.select("key", "original_id", "taken_at").toDF(
        "old_key", "old_holder", "taken_at"
    )
    new_key_states = states.select("key", "original_id", "left_at").toDF(
        "new_key", "new_holder", "left_at"
    )
    return (
        join_aggregate(
            join_aggregate(changes, old_key_states, ["old_key"]),
            new_key_states,
            ["new_key"],
        )
        .filter(col("old_holder").isNotNull() | (col("taken_at") < col("seq")))
        .filter(col("new_holder").isNull() | (col("left_at") < col("seq")))
        .drop("taken_at", "left_at")
    )


def _replay_groups(
    grouped: DataFrame, previously_applied: DataFrame | None
) -> DataFrame:
    applied = fold_groups(
        grouped,
        ["component"],
        ["seq", "old_key", "new_key", "old_holder", "new_holder"],
        _iter_successful_changes,
        "seq bigint, original_id bigint, new_key bigint",
    )
    return (
        applied
        if previously_applied is None
        else previously_applied.unionByName(applied)
    )


def _iter_successful_changes(changes: Iterator[tuple]) -> Iterator[tuple]:
    owner_by_key: dict[int, int | None] = {}
    for seq, old_key, new_key, old_key_owner, new_key_owner in changes:
        original_id = owner_by_key.get(old_key, old_key_owner)
        if original_id is not None and owner_by_key.get(new_key, new_key_owner) is None:
            owner_by_key[old_key], owner_by_key[new_key] = None, original_id
            yield seq, original_id, new_key


def _summarize_key_changes(applied: DataFrame) -> DataFrame:
    return applied.groupBy("original_id").agg(
        max_by("new_key", "seq").alias("final_id"),
        count("*").alias("change_count"),
        F.max("seq").alias("last_seq"),
    )
