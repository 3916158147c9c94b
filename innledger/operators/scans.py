"""Running aggregates and stateful folds over the ordered rows of each key."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_OUTPUT_BATCH_ROWS = 10_000


def with_exclusive_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    agg_func: Callable[[str], Column],
    value_col: str,
    output_col: str,
    block: Column,
) -> DataFrame:
    """Add ``output_col``, the sum, minimum or maximum of ``value_col`` over a key's preceding rows.

    Partitioning by key alone would send a hot key to one task. Instead, ``block`` buckets the
    non-null ``order`` column, and each block gets its own window partition, starting with an extra
    row that aggregates all preceding blocks. The result is null for a key's first row.
    """
    frame = (Window.unboundedPreceding, -1)
    bucketed = df.withColumn("_block", block)
    block_window = Window.partitionBy(*keys).orderBy("_block").rowsBetween(*frame)
    carryover = (
        bucketed.groupBy(*keys, "_block")
        .agg(agg_func(value_col).alias(value_col))
        .withColumn(value_col, agg_func(value_col).over(block_window))
    )
    row_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(asc_nulls_first(order))
        .rowsBetween(*frame)
    )
    return (
        bucketed.unionByName(carryover, allowMissingColumns=True)
        .withColumn(output_col, agg_func(value_col).over(row_window))
        .where(col(order).isNotNull())
        .drop("_block")
    )


def fold_groups(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    fold_func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``fold_func`` to each group's sorted ``columns`` tuples and return the rows it yields.

    Use this when each row depends on the outcome of earlier rows, which window functions cannot
    express. Groups are streamed in Arrow batches, so millions of small groups cost no more than a
    few large ones. Callers must bound the group size.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(
            _iter_keyed_records(batch, len(keys)) for batch in batches
        )
        groups = groupby(records, key=itemgetter(0))
        results = chain.from_iterable(
            fold_func(map(itemgetter(1), group)) for _, group in groups
        )
        while chunk := list(islice(results, _OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(
                [list(values) for values in zip(*chunk)], schema=arrow_schema
            )

    grouped = (
        df.select(*keys, *columns)
        .repartition(*keys)
        .sortWithinPartitions(*keys, *columns)
    )
    return grouped.mapInArrow(fold_partition, schema)


def _iter_keyed_records(
    batch: pa.RecordBatch, num_key_cols: int
) -> Iterator[tuple[tuple, tuple]]:
    # NumPy converts a column to a list much faster than Arrow, but cannot represent null integers.
    columns = [
        (
            column.to_pylist()
            if column.null_count
            else column.to_numpy(zero_copy_only=False).tolist()
        )
        for column in batch.columns
    ]
    return zip(zip(*columns[:num_key_cols]), zip(*columns[num_key_cols:]))
