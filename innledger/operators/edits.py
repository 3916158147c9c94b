"""Apply partial updates in sequence and build the resulting version history.

Edits to the same row use a single window partition, unless there are too many for one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    last,
    lead,
    max_by,
    row_number,
    struct,
    when,
)

from innledger.operators.numbering import number_rows, number_rows_per_group
from innledger.operators.skew import MAX_ROWS_PER_TASK, dispatch_by_group_size


def apply_edits(
    base_df: DataFrame,
    edits: DataFrame,
    key: str,
    columns: Sequence[str],
    task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Return each edit with the row's ``columns`` before and after it, as ``old`` and ``new`` structs.

    Edits are applied in order of their unique ``seq``. A null leaves the column unchanged.
    """

    def previous_non_null(partition_cols: Sequence[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return struct(
            *[last(c, ignorenulls=True).over(window).alias(c) for c in columns]
        )

    def coalesce_fields(*prefixes: str) -> Column:
        return struct(
            *[coalesce(*[prefix + c for prefix in prefixes]).alias(c) for c in columns]
        )

    def forward_fill_by_key(df: DataFrame) -> DataFrame:
        return df.withColumn("earlier", previous_non_null([key], "seq"))

    def forward_fill_by_block(df: DataFrame) -> DataFrame:
        bucketed = number_rows(df, [key, "seq"], "block")
        bucketed = bucketed.withColumn("block", floor(col("block") / task_rows))
        latest_values = [
            max_by(c, when(col(c).isNotNull(), col("seq"))).alias(c) for c in columns
        ]
        block_values = bucketed.groupBy(key, "block").agg(*latest_values)
        carryover = block_values.select(
            key, "block", previous_non_null([key], "block").alias("carried")
        )
        filled = bucketed.withColumn(
            "earlier", previous_non_null([key, "block"], "seq")
        )
        joined = filled.join(carryover, [key, "block"])
        return joined.select(
            *df.columns, coalesce_fields("earlier.", "carried.").alias("earlier")
        )

    return (
        dispatch_by_group_size(
            edits,
            [key],
            task_rows,
            small=forward_fill_by_key,
            large=forward_fill_by_block,
        )
        .join(base_df.select(key, struct(*columns).alias("stored")), key)
        .withColumn("old", coalesce_fields("earlier.", "stored."))
        .withColumn("new", coalesce_fields("", "old."))
        .drop("earlier", "stored", *columns)
    )


def build_version_history(
    versions: DataFrame, key: str, task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Add ``place``, the 1-based version number in ``seq`` order (nulls first), and ``valid_to``.

    ``valid_to`` is the next version's ``valid_from``, or null for the latest version.
    """

    def build_with_window(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(key).orderBy("seq")
        return df.withColumns(
            {
                "place": row_number().over(window),
                "valid_to": lead("valid_from").over(window),
            }
        )

    def build_with_self_join(df: DataFrame) -> DataFrame:
        numbered = number_rows_per_group(df, [key], ["seq"], "place")
        next_versions = numbered.select(key, col("place") - 1, "valid_from")
        return numbered.join(
            next_versions.toDF(key, "place", "valid_to"), [key, "place"], "left"
        )

    return dispatch_by_group_size(
        versions, [key], task_rows, small=build_with_window, large=build_with_self_join
    )
