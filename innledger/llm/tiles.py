"""Shared similarity join helpers: duplicate grouping, bounded tiles and connected components.

A join collapses each group of exact duplicates into one *node* and partitions the nodes into
*cells* so that every candidate pair shares a cell. An oversized cell is split into blocks, and each
pair of blocks forms a *tile*, the unit of work a task holds in memory. A tile emits one row per
linked node rather than one per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    sequence,
    signum,
    zeroifnull,
)

from innledger.llm.batches import map_batches
from innledger.operators.components import connected_components
from innledger.operators.skew import join_aggregate
from innledger.sources.workspace import materialize

# Takes the row indices of a tile's two blocks (the same object for a self-join) and yields edges
# as pairs of row index arrays. Each edge must be emitted by exactly one tile.
EdgeFinder = Callable[[np.ndarray, np.ndarray], Iterable[tuple[np.ndarray, np.ndarray]]]

_OUTPUT_BATCH_ROWS = 10_000


def assign_node_ids(df: DataFrame) -> DataFrame:
    """Replace ``digest`` with its group's minimum ``id`` (``node``) and row count (``copies``).

    Rows with a null digest get a null node and match nothing.
    """
    hashed = df.filter(col("digest").isNotNull())
    groups = hashed.groupBy("digest").agg(
        F.min("id").alias("node"), count("*").alias("copies")
    )
    unhashed = df.filter(col("digest").isNull())
    result = join_aggregate(hashed, groups, ["digest"]).unionByName(
        unhashed, allowMissingColumns=True
    )
    return materialize(result.drop("digest"))


def replicate_to_tiles(
    members: DataFrame, block: Column, first: Column, last: Column
) -> DataFrame:
    """Replicate each row in ``block`` of a ``cell`` once per block from ``first`` to ``last``.

    Adds the ``tile`` key and the row's ``side`` of that tile, which is 0 for a self-join.
    """
    cell = col("cell").cast("string")
    other_block = col("other")
    tile_key = concat_ws(
        "/", cell, least(block, other_block), greatest(block, other_block)
    )
    return (
        members.withColumn("other", explode(sequence(first, last)))
        .withColumns(
            {"tile": tile_key, "side": signum(block - other_block).cast("byte")}
        )
        .drop("other")
    )


def compute_edges_by_tile(
    tiles: DataFrame, process_tile: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Run ``process_tile`` on each tile and materialize its :func:`aggregate_edges` output."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for tile in _rebatch_by_tile(batches):
            buffer.append(process_tile(tile))
            buffer_size += 1 + buffer[-1].shape[1]
            if buffer_size >= _OUTPUT_BATCH_ROWS:
                yield pa.record_batch(
                    list(np.hstack(buffer)), ["node", "root", "n_links"]
                )
                buffer, buffer_size = [], 0
        if buffer:
            yield pa.record_batch(list(np.hstack(buffer)), ["node", "root", "n_links"])

    grouped = tiles.repartition("tile").sortWithinPartitions("tile")
    return materialize(
        map_batches(grouped, process_partition, "node long, root long, n_links long")
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    slices, current_key = [], None
    for batch in batches:
        runs = pc.run_end_encode(batch["tile"])
        bounds = pairwise([0, *runs.run_ends.to_pylist()])
        for tile_key, (start, end) in zip(runs.values.to_pylist(), bounds):
            if slices and tile_key != current_key:
                yield pa.concat_batches(slices)
                slices = []
            slices.append(batch[start:end])
            current_key = tile_key
    if slices:
        yield pa.concat_batches(slices)


def aggregate_edges(
    nodes: np.ndarray, copies: np.ndarray, sides: np.ndarray, find_edges: EdgeFinder
) -> np.ndarray:
    """Return ``node``, union-find ``root`` and ``n_links`` for each linked node in a tile.

    In ``n_links``, each edge is weighted by the other endpoint's ``copies``.
    """
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides > 0) if sides.any() else left
    roots = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    if len(nodes) > 1 and len(left) and len(right):
        for src, dst in find_edges(left, right):
            np.add.at(n_links, src, copies[dst])
            np.add.at(n_links, dst, copies[src])
            _union_sets(roots, src, dst)
    return np.stack([nodes, nodes[roots], n_links])[:, n_links > 0]


def _union_sets(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union each ``(src, dst)`` pair, updating ``roots`` in place with full path compression."""
    while (disjoint := roots[src] != roots[dst]).any():
        src = roots[src[disjoint]]
        dst = roots[dst[disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def resolve_components(edges: DataFrame) -> DataFrame:
    """Map each linked ``node`` to its ``component_id``, the minimum node in its component."""
    components = connected_components(edges.select("node", "root").toDF("a", "b"))
    return components.select("node", col("component").alias("component_id"))


def assign_component_ids(
    df: DataFrame, components: DataFrame, edges: DataFrame | None = None
) -> DataFrame:
    """Replace ``node`` and ``copies`` with ``component_id`` and, given all edges, ``n_links``."""
    new_cols = {"component_id": coalesce("component_id", "node", "id")}
    if edges is not None:
        aggs = F.sum("n_links").alias("n_links"), F.min("component_id").alias(
            "component_id"
        )
        components = edges.unionByName(components, True).groupBy("node").agg(*aggs)
        new_cols["n_links"] = zeroifnull("n_links") + zeroifnull(col("copies") - 1)
    return (
        join_aggregate(df, components, ["node"], "left")
        .withColumns(new_cols)
        .drop("node", "copies")
    )
