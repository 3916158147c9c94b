"""Helpers for detecting and handling data skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode, least, lit, sequence

from innledger.sources.workspace import materialize

# Maximum rows per group that a task keeps in memory. Larger groups are split, never truncated.
MAX_ROWS_PER_TASK = 200_000


def _find_oversized_groups(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    return df.groupBy(*keys).count().filter(col("count") > limit).drop("count")


def all_groups_within_limit(df: DataFrame, keys: Sequence[str], limit: int) -> bool:
    """Return whether every key has at most ``limit`` rows."""
    return _find_oversized_groups(df, keys, limit).isEmpty()


def find_hot_keys(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame | None:
    """Return the keys with more than ``limit`` rows, or None if there are none."""
    return (
        None
        if all_groups_within_limit(df, keys, limit)
        else materialize(_find_oversized_groups(df, keys, limit))
    )


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that match ``keys`` and rows that do not."""
    return df.join(keys, keys.columns, "left_semi"), df.join(
        keys, keys.columns, "left_anti"
    )


def dispatch_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    limit: int,
    small: Callable[[DataFrame], DataFrame],
    large: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``large`` to the keys with more than ``limit`` rows, if any, and ``small`` to the rest.

    This keeps a few hot keys from forcing the more expensive strategy on all other keys.
    """
    hot_keys = find_hot_keys(df, keys, limit)
    if hot_keys is None:
        return small(df)
    large_groups, small_groups = split_by_keys(df, hot_keys)
    return small(small_groups).unionByName(large(large_groups))


def get_max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the row count of the largest group, or 0 if ``df`` is empty."""
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per key, allowing skewed partitions to be split.

    Adaptive query execution splits a skewed partition only if both join inputs come directly from
    a shuffle. A plain equi-join would prevent this by reusing the aggregate's partitioning.
    Null-safe equality hashes differently, which forces a splittable shuffle on both sides.
    """
    key_aliases = {key: f"_per_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(agg_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def repeat_rows(
    df: DataFrame, count_col: str, task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    This reverses a count aggregation used to avoid a skewed join. Large counts are split into
    chunks of at most ``task_rows``, which are repartitioned before being exploded.
    """
    count = col(count_col)
    chunks = (
        df.filter(count > task_rows)
        .withColumn("_done", explode(sequence(lit(0), count - 1, lit(task_rows))))
        .withColumn(count_col, least(count - col("_done"), lit(task_rows)))
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "_done", *df.columns
        )
        .drop("_done")
    )
    copies = explode(array_repeat(lit(True), count.cast("int")))
    bounded = df.filter(count <= task_rows).unionByName(chunks)
    return bounded.withColumn("_copy", copies).drop(count_col, "_copy")
