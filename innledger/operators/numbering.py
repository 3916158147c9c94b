"""Gapless row numbering and ranking without moving a whole table or group to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from innledger.sources.workspace import materialize

# ``monotonically_increasing_id`` stores the row index in the low 33 bits and the partition ID above.
_ROW_BITS = 33


def number_rows(rows: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Add a 1-based row number as column ``name``, sorted by ``order``, which must have no ties.

    Rows are range-partitioned, sorted, numbered per partition and materialized once. Only partition
    sizes are collected, to compute the offsets. The result is cheap to read repeatedly.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = materialize(sorted_df.withColumn(name, monotonically_increasing_id()))
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset_array = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    row_index = col(name).bitwiseAND((1 << _ROW_BITS) - 1)
    return numbered.withColumn(name, offset_array[partition_id] + row_index)


def number_rows_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Like :func:`number_rows`, but restart at 1 for each group. ``keys`` must be non-null."""
    numbered = number_rows(rows, [*keys, *order], name)
    group_offsets = numbered.groupBy(*keys).agg((F.min(name) - 1).alias("_before"))
    joined = numbered.join(materialize(group_offsets), list(keys))
    return joined.withColumn(name, col(name) - col("_before")).drop("_before")


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    name: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their rank in column ``name``.

    Spark applies the limit before the shuffle, so each task emits at most ``n`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, rank).filter(col(name) <= n)


def fill_missing_keys(
    rows: DataFrame,
    existing: DataFrame | None,
    key: str,
    order: Sequence[str] = ("seq",),
    where: Column | None = None,
    above: int | None = None,
) -> DataFrame:
    """Assign consecutive IDs in ``order`` to rows with a null ``key``, preserving supplied IDs.

    New IDs start after the maximum of the supplied IDs and, if given, ``existing`` IDs and ``above``.
    Rows that fail ``where`` are not numbered and do not count towards that maximum. ``rows`` is
    read several times, so it should be materialized.
    """
    is_eligible = lit(True) if where is None else where
    needs_key = is_eligible & col(key).isNull()
    keys = rows.filter(is_eligible).select(key)
    keys = keys if existing is None else keys.unionByName(existing.select(key))
    max_id_expr = greatest(F.max(key), lit(above).cast("long"))
    max_id, null_count = keys.agg(max_id_expr, count_if(col(key).isNull())).first()
    if not null_count:
        return rows
    numbered = number_rows(rows.filter(needs_key), order, key)
    return numbered.withColumn(key, col(key) + (max_id or 0)).unionByName(
        rows.filter(~needs_key)
    )
