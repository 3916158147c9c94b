"""Count the intervals that contain each probe interval, without generating the pairs.

A span covers a probe if ``span.lo <= probe.lo`` and ``span.hi >= probe.hi``. For a key with millions
of both, a range join would compare every pair. Treating the problem as two-dimensional dominance
counting requires only a few sorts.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from innledger.operators.numbering import number_rows
from innledger.operators.skew import (
    MAX_ROWS_PER_TASK,
    join_aggregate,
    get_max_group_size,
)
from innledger.sources.tables import union_all
from innledger.sources.workspace import materialize


def count_covering(
    spans: DataFrame,
    probes: DataFrame,
    keys: Sequence[str],
    task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Return probes covered by a span with the same key, adding ``covers`` and ``first_label``.

    Both inputs need ``keys`` and integer ``lo`` and ``hi`` columns, all non-null. Spans also need an
    integer ``label``. ``covers`` counts the covering spans and ``first_label`` is their minimum label.
    """
    point_keys = [*keys, "lo", "hi"]
    points = spans.select(*point_keys, lit(1).alias("weight"), "label").unionByName(
        probes.select(*point_keys, lit(0).alias("weight"), lit(0).alias("label"))
    )
    coverage = _compute_coverage(points, keys, task_rows)
    coverage_counts = coverage.withColumnsRenamed(
        {"weight": "covers", "label": "first_label"}
    )
    return join_aggregate(probes, coverage_counts, point_keys)


def _is_probe() -> Column:
    return col("weight") == 0


def _aggregate_points(
    points: DataFrame, group_cols: Sequence[Column | str]
) -> DataFrame:
    return points.groupBy(*group_cols).agg(
        F.sum("weight").alias("weight"), F.min("label").cast("long").alias("label")
    )


def _compute_coverage(
    points: DataFrame, keys: Sequence[str], task_rows: int
) -> DataFrame:
    """Compute the total weight and minimum label covering each distinct probe (a zero-weight point).

    A key too large for one task is partitioned into a grid of equal-sized columns by ``lo`` and
    equal-sized bands by descending ``hi``. A covering span is then in the probe's column, otherwise
    in its band, or otherwise in an earlier column and band. The first two cases each fit in one
    task. The third is solved recursively on the much smaller grid.
    """
    point_keys = [*keys, "lo", "hi"]
    points = materialize(
        _aggregate_points(points, [*point_keys, _is_probe().alias("_probe")]).drop(
            "_probe"
        )
    )
    max_group_size = get_max_group_size(points, keys)
    partition_size = max(task_rows, 4 * isqrt(max_group_size))
    if max_group_size <= partition_size:
        return _compute_partition_coverage(points, keys, lit(0), col("lo"))

    ranked_by_lo = number_rows(points, [*keys, "lo", _is_probe(), "hi"], "column")
    ranked_by_hi = number_rows(
        ranked_by_lo, [*keys, desc("hi"), _is_probe(), "lo"], "band"
    )
    bucketed = ranked_by_hi.withColumns(
        {name: expr(f"`{name}` div {partition_size}") for name in ("column", "band")}
    )
    probe_offset = _is_probe().cast("int")
    grid_coords = {"lo": col("column") - probe_offset, "hi": probe_offset - col("band")}
    grid_points = bucketed.withColumns(
        {"own_lo": col("lo"), "own_hi": col("hi"), **grid_coords}
    )
    grid_coverage = join_aggregate(
        grid_points.where(_is_probe()).select(*point_keys, "own_lo", "own_hi"),
        _compute_coverage(grid_points, keys, task_rows),
        point_keys,
    ).select(
        *keys, col("own_lo").alias("lo"), col("own_hi").alias("hi"), "weight", "label"
    )
    column_coverage = _compute_partition_coverage(
        bucketed, keys, col("column"), col("lo")
    )
    band_coverage = _compute_partition_coverage(
        bucketed, keys, col("band"), grid_coords["lo"]
    )
    return _aggregate_points(
        union_all([column_coverage, band_coverage, grid_coverage]), point_keys
    )


def _compute_partition_coverage(
    points: DataFrame, keys: Sequence[str], partition_id: Column, start: Column
) -> DataFrame:
    """Compute each probe's coverage within its partition, comparing ``start`` instead of ``lo``."""
    columns = [*keys, "lo", "hi", "weight", "label"]

    def compute_group_coverage(group: pd.DataFrame) -> pd.DataFrame:
        spans = group[group["weight"] > 0].sort_values("start")
        probes = group[group["weight"] == 0]
        prefix_lengths = np.searchsorted(spans["start"], probes["start"], side="right")
        weight, label = _query_prefix_coverage(
            spans, prefix_lengths, probes["hi"].to_numpy()
        )
        return probes.assign(weight=weight, label=label).loc[weight > 0, columns]

    partitioned = points.select(
        *columns, partition_id.alias("slab"), start.alias("start")
    )
    return partitioned.groupBy(*keys, "slab").applyInPandas(
        compute_group_coverage, points.select(columns).schema
    )


def _query_prefix_coverage(
    spans: pd.DataFrame, prefix_lengths: np.ndarray, probe_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total weight and minimum label of spans with ``hi >= probe_ends`` in each prefix.

    Each prefix decomposes into power-of-two blocks, one per set bit of its length. For each block
    size, spans are sorted by descending ``hi`` within blocks, so a probe needs one binary search.
    """
    num_spans = len(spans)
    weight = np.zeros(len(prefix_lengths), np.int64)
    if not num_spans:
        return weight, weight
    negated_ends, end_rank = np.unique(-spans["hi"].to_numpy(), return_inverse=True)
    labels, label_rank = np.unique(spans["label"].to_numpy(), return_inverse=True)
    end_rank_limit = np.searchsorted(negated_ends, -probe_ends, side="right")
    min_rank = np.full(len(prefix_lengths), len(labels) - 1)
    for bit in range(num_spans.bit_length()):
        block_offset = (np.arange(num_spans) >> bit) * (num_spans + 1)
        order = np.argsort(block_offset + end_rank, kind="stable")
        prefix_sums = np.concatenate(([0], spans["weight"].to_numpy()[order].cumsum()))
        running_min = (
            np.minimum.accumulate(label_rank[order] - block_offset) + block_offset
        )

        probe_idx = np.flatnonzero((prefix_lengths >> bit) & 1)
        start = ((prefix_lengths[probe_idx] >> bit) - 1) << bit
        search_keys = block_offset[start] + end_rank_limit[probe_idx]
        stop = np.searchsorted(block_offset + end_rank[order], search_keys)
        weight[probe_idx] += prefix_sums[stop] - prefix_sums[start]
        matched = stop > start
        min_rank[probe_idx[matched]] = np.minimum(
            min_rank[probe_idx[matched]], running_min[stop[matched] - 1]
        )
    return weight, labels[min_rank]
