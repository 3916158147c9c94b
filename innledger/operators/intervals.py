"""Per-key interval operations: gaps, containment and chains of overlapping spans (islands).

Spans are defined by the ``lo`` and ``hi`` columns. For keys that fit in one task, all steps share a
single shuffle. Larger keys are partitioned by ``block``, an expression that buckets ``lo``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, when

from innledger.operators.scans import with_exclusive_running_aggregate
from innledger.operators.skew import (
    MAX_ROWS_PER_TASK,
    dispatch_by_group_size,
    join_aggregate,
)


def _with_running_max_end(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``reach``, the maximum end of all preceding spans. Each key must fit in one task."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("lo")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return spans.withColumn("reach", F.max("hi").over(window))


def _running_max_end_per_start(
    spans: DataFrame, keys: Sequence[str], block: Column
) -> DataFrame:
    """Like :func:`_with_running_max_end`, for keys of any size. One row per start keeps blocks small."""
    starts = spans.groupBy(*keys, "lo").agg(F.max("hi").alias("hi"))
    return with_exclusive_running_aggregate(
        starts, keys, "lo", F.max, "hi", "reach", block
    )


def find_gaps(
    spans: DataFrame,
    keys: Sequence[str],
    block: Column,
    task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Return the gaps between each key's spans as ``gap_start`` and ``gap_end``."""
    with_max_end = dispatch_by_group_size(
        spans.select(*keys, "lo", "hi"),
        keys,
        task_rows,
        small=lambda df: _with_running_max_end(df, keys),
        large=lambda df: _running_max_end_per_start(df, keys, block),
    )
    gaps = with_max_end.filter(col("lo") > col("reach"))
    return gaps.select(*keys, "reach", "lo").toDF(*keys, "gap_start", "gap_end")


def covered(
    spans: DataFrame, probes: DataFrame, keys: Sequence[str], block: Column
) -> DataFrame:
    """Return the probes whose ``[lo, hi]`` interval is contained in a span with the same key.

    Intended for keys known to be large, so it always partitions by ``block``.
    """
    probe_starts = probes.select(*keys, "lo")
    points = spans.select(*keys, "lo", "hi").unionByName(
        probe_starts, allowMissingColumns=True
    )
    max_end = greatest("hi", "reach").alias("reach")
    max_end_by_start = _running_max_end_per_start(points, keys, block).select(
        *keys, "lo", max_end
    )
    joined = join_aggregate(probes, max_end_by_start, [*keys, "lo"])
    return joined.filter(col("reach") >= col("hi")).drop("reach")


def with_chain_start(
    spans: DataFrame,
    keys: Sequence[str],
    block: Column,
    output_col: str,
    touching_links: bool,
    task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Add ``output_col``, the start of the chain of overlapping spans that each span belongs to.

    If ``touching_links`` is true, a span that starts exactly where another ends continues its chain.
    """
    start, max_end = col("lo"), col("reach")
    new_chain_start = when(
        start <= max_end if touching_links else start < max_end, None
    ).otherwise(start)

    def assign_chains_by_key(df: DataFrame) -> DataFrame:
        chain_start = F.max(new_chain_start).over(
            Window.partitionBy(*keys).orderBy("lo")
        )
        return _with_running_max_end(df, keys).select(
            *df.columns, chain_start.alias(output_col)
        )

    def assign_chains_by_block(df: DataFrame) -> DataFrame:
        starts = _running_max_end_per_start(df, keys, block).withColumn(
            "opens", new_chain_start
        )
        filled = with_exclusive_running_aggregate(
            starts, keys, "lo", F.max, "opens", "opened", block
        )
        chains = filled.select(
            *keys, "lo", coalesce("opens", "opened").alias(output_col)
        )
        return join_aggregate(df, chains, [*keys, "lo"])

    return dispatch_by_group_size(
        spans, keys, task_rows, small=assign_chains_by_key, large=assign_chains_by_block
    )
