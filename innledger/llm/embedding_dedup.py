"""Exact near-duplicate detection by cosine similarity, using a subspace pigeonhole join.

Unit vectors with cosine similarity at least t have a squared distance of at most 2 - 2t. When the
dimensions are split into small blocks, at least one block is within its proportional share of that
bound. A random rotation is applied first to spread the variance evenly across blocks.

Each block is range-joined on a grid: a vector is replicated to every cell within half the radius,
so the cell containing a close pair's midpoint has both vectors. Within a cell, a sweep along one
more dimension finds candidate pairs, whose cosine similarity is verified in double precision.

The rotation is quantized to integers and the radius is widened to cover the rounding error. All
tasks therefore agree on which block and cell a pair belongs to, and each edge is counted once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise
from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    forall,
    lit,
    pmod,
    sha2,
    to_json,
    unhex,
    when,
    xxhash64,
)

from innledger.llm.batches import (
    binary_array,
    get_bytes_and_offsets,
    list_array,
    map_slices,
)
from innledger.llm.sieve import deduplicate_by_id
from innledger.llm.tiles import (
    replicate_to_tiles,
    assign_component_ids,
    resolve_components,
    compute_edges_by_tile,
    aggregate_edges,
    assign_node_ids,
)
from innledger.sources.workspace import materialize

BLOCK_VALUES = 1 << 20

# Dot products of coordinates quantized to this scale are exact in single precision.
_SCALE = 2048
# At this scale they are exact in double precision.
_FINE_SCALE = 2.0**25
_CELL_ROWS = 1 << 14
_PACK_VALUES = 1 << 16
_SHRINK_PER_GRID_DIMENSION = 1.7
_STRIP_ROWS = 64
_PAIR_VALUES = 1 << 20


@dataclass(frozen=True)
class SubspacePartitioner:
    """Rotates vectors, splits them into blocks and partitions each on a ``grid_dims``-D grid."""

    threshold: float
    block_dims: int
    grid_dims: int
    seed: int
    value_type: type
    rotations: dict = field(default_factory=dict)

    def blocks(self, dims: int) -> list[tuple[slice, int]]:
        """Return each block's dimension slice and quantized radius, padded for rounding error."""
        num_blocks = ceil(dims / self.block_dims)
        radius_per_dim = _SCALE * sqrt((2 - 2 * self.threshold) / dims) + 1.05
        bounds = pairwise(
            dims * block_id // num_blocks for block_id in range(num_blocks + 1)
        )
        return [(slice(a, b), ceil(radius_per_dim * sqrt(b - a))) for a, b in bounds]

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize and rotate the vectors, then quantize them to integer coordinates."""
        dims = vectors.shape[1]
        if dims not in self.rotations:
            q, r = np.linalg.qr(
                np.random.RandomState(self.seed).standard_normal((dims, dims))
            )
            self.rotations[dims] = np.rint(q * np.sign(np.diag(r)) * _FINE_SCALE)
        normed = np.rint(
            vectors * (_FINE_SCALE / np.linalg.norm(vectors, axis=1, keepdims=True))
        )
        return np.rint(normed @ self.rotations[dims] * (_SCALE / _FINE_SCALE**2))

    def cells(
        self, points: np.ndarray
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield each block's cell keys, row indices grouped by cell, and per-cell offsets.

        A cell key is a list of the vector length, the block index and the grid coordinates.
        """
        for block_id, (columns, radius) in enumerate(self.blocks(points.shape[1])):
            rows = np.arange(len(points))
            sq_dist = np.zeros(len(points), np.int64)
            cell = np.zeros((len(points), 2 + self.grid_dims), np.int32)
            cell[:, :2] = points.shape[1], block_id
            for axis, values in enumerate(
                points[:, columns].T[: self.grid_dims], start=2
            ):
                cell[:, axis], offset = np.divmod(
                    values[rows].astype(np.int64), 2 * radius
                )
                new_sq_dist = sq_dist + np.minimum(offset, 2 * radius - offset) ** 2
                near = 4 * new_sq_dist <= radius**2
                neighbors = cell[near]
                neighbors[:, axis] += np.where(offset[near] < radius, -1, 1)
                rows = np.append(rows, rows[near])
                sq_dist = np.append(sq_dist, new_sq_dist[near])
                cell = np.vstack([cell, neighbors])
            order = np.lexsort(cell.T)
            cell = cell[order]
            starts = np.flatnonzero(
                np.append(True, (cell[1:] != cell[:-1]).any(axis=1))
            )
            cell_keys = list_array(
                cell[starts].ravel(), np.arange(len(starts) + 1) * cell.shape[1]
            )
            yield cell_keys, rows[order], np.append(starts, len(rows))

    def _record(self, dims: int) -> np.dtype:
        return np.dtype(
            [("node", "i8"), ("copies", "i8"), ("vector", self.value_type, (dims,))]
        )

    def _placed(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        lengths = pc.list_value_length(batch["vector"]).to_numpy()
        for dims in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == dims)
            chunk_size = _PACK_VALUES // dims + 1
            for start in range(0, len(rows), chunk_size):
                chunk = batch.take(rows[start : start + chunk_size])
                records = np.empty(len(chunk), self._record(dims))
                records["node"], records["copies"] = chunk["node"], chunk["copies"]
                records["vector"] = (
                    chunk["vector"].flatten().to_numpy().reshape(-1, dims)
                )
                for assignments in self.cells(
                    self.rotate(_rescale_vectors(records["vector"]))
                ):
                    yield records, *assignments

    def cell_loads(self, batch: pa.RecordBatch) -> Iterator[list]:
        """Yield the number of vector elements that a batch contributes to each cell."""
        for records, cell_keys, _, offsets in self._placed(batch):
            yield [cell_keys, np.diff(offsets) * records["vector"].shape[1]]

    def packs(self, batch: pa.RecordBatch) -> Iterator[list]:
        """Group a batch by cell into rows of cell key, first node id and serialized records."""
        for records, cell_keys, rows, offsets in self._placed(batch):
            packed = records.take(rows).view(np.uint8)
            first_nodes = records["node"][rows[offsets[:-1]]]
            yield [
                cell_keys,
                first_nodes,
                binary_array(packed, offsets * records.itemsize),
            ]

    def link_tile(self, tile: pa.RecordBatch) -> np.ndarray:
        """Find and aggregate the similarity edges among the serialized records of one tile."""
        dims, *cell = tile["cell"][0].as_py()
        packed, offsets = get_bytes_and_offsets(tile["records"])
        records = packed.view(self._record(dims))
        sides = tile["side"].to_numpy().repeat(np.diff(offsets) // records.itemsize)
        find_edges = partial(
            self._find_links, _rescale_vectors(records["vector"]), cell[0], cell[1:]
        )
        return aggregate_edges(
            records["node"], records["copies"].copy(), sides, find_edges
        )

    def _find_links(
        self,
        vectors: np.ndarray,
        block_id: int,
        cell: list[int],
        left: np.ndarray,
        right: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each similar pair only in its midpoint's cell of its first in-range block."""
        dims = vectors.shape[1]
        points = self.rotate(vectors)
        *prev_blocks, (block, radius) = [
            (points[:, columns].astype(np.float32), radius)
            for columns, radius in self.blocks(dims)[: block_id + 1]
        ]
        sq_norms = np.einsum("ij,ij->i", vectors, vectors)
        for a, b in _range_join(block, radius, left, right, _PAIR_VALUES // dims + 1):
            for values, coordinate in zip(block.T, cell):
                twice_midpoint = values[a] + values[b] - 4 * radius * coordinate
                in_cell = (0 <= twice_midpoint) & (twice_midpoint < 4 * radius)
                a, b = a[in_cell], b[in_cell]
            for prev_block, prev_radius in prev_blocks:
                difference = prev_block.take(a, 0) - prev_block.take(b, 0)
                out_of_range = (
                    np.einsum("ij,ij->i", difference, difference) > prev_radius**2
                )
                a, b = a[out_of_range], b[out_of_range]
            dot_products = np.einsum("ij,ij->i", vectors.take(a, 0), vectors.take(b, 0))
            is_similar = (
                dot_products / np.sqrt(sq_norms[a] * sq_norms[b]) >= self.threshold
            )
            yield a[is_similar], b[is_similar]


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two to avoid overflow when squaring."""
    rows = vectors.astype(np.float64)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _range_join(
    block: np.ndarray, radius: int, left: np.ndarray, right: np.ndarray, batch_size: int
) -> Iterator[np.ndarray]:
    """Yield batches of row pairs within ``radius``, using a sweep along the last dimension."""
    is_self_join = left is right
    left, right = (
        rows[np.argsort(block[rows, -1], kind="stable")] for rows in (left, right)
    )
    sq_norms = np.einsum("ij,ij->i", block, block)
    probe_side = np.column_stack([2 * block[left], np.full(len(left), -1, np.float32)])
    build_side = np.column_stack([block[right], sq_norms[right]]).T.copy()
    thresholds = (sq_norms[left] - radius**2)[:, None]
    pairs, num_pairs = [], 0
    for start in range(0, len(left), _STRIP_ROWS):
        strip = slice(start, start + _STRIP_ROWS)
        sweep_coords = block[left[strip], -1]
        low = (
            start
            if is_self_join
            else np.searchsorted(build_side[-2], sweep_coords[0] - radius)
        )
        high = np.searchsorted(build_side[-2], sweep_coords[-1] + radius, "right")
        matches = np.flatnonzero(
            probe_side[strip] @ build_side[:, low:high] >= thresholds[strip]
        )
        a, b = np.divmod(matches, max(high - low, 1))
        a, b = (a[a < b], b[a < b]) if is_self_join else (a, b)
        pairs.append(np.stack([left[start + a], right[low + b]]))
        num_pairs += len(a)
        if num_pairs >= batch_size or strip.stop >= len(left):
            yield from np.array_split(
                np.hstack(pairs), num_pairs // batch_size + 1, axis=1
            )
            pairs, num_pairs = [], 0


def cluster_by_cosine_similarity(
    rows: DataFrame,
    threshold: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_dims: int = 8,
    grid_dims: int | None = None,
    block_values: int = BLOCK_VALUES,
    seed: int = 0,
) -> DataFrame:
    """Cluster vectors, returning each one's integer id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors of equal length share an edge if their cosine similarity is at least ``threshold``;
    there are no false negatives. ``component_id`` is the smallest id in the connected component,
    and ``kept`` is true for that row. Null, empty and zero vectors, and vectors with a null or
    non-finite element, have no edges. Rows are deduplicated by id, keeping the greatest vector;
    rows with a null id are dropped. Other columns are ignored.

    The remaining parameters affect only performance. By default, ``grid_dims`` grows with the row
    count. Each task holds two blocks of about ``block_values`` vector elements.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    is_fp32 = rows.select(vector_col).dtypes[0][1] == "array<float>"
    vector = (
        col(vector_col)
        .cast("array<float>" if is_fp32 else "array<double>")
        .alias("vector")
    )
    vectors = rows.select(col(id_col).cast("long").alias("id"), vector)
    vectors = deduplicate_by_id(vectors, "id", [desc("vector")])
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & exists("vector", lambda value: value != 0)
    digest = when(is_valid, unhex(sha2(to_json("vector"), 256)))
    node_map = assign_node_ids(
        materialize(vectors.select("id", digest.alias("digest")))
    )
    nodes = materialize(
        node_map.filter(col("id") == col("node")).join(vectors, "id").drop("id")
    )

    if grid_dims is None:
        required_dims = ceil(
            log(max(nodes.count() / _CELL_ROWS, 1), _SHRINK_PER_GRID_DIMENSION)
        )
        grid_dims = min(max(required_dims, 2), block_dims)
    partitioner = SubspacePartitioner(
        threshold, block_dims, grid_dims, seed, np.float32 if is_fp32 else np.float64
    )
    loads = map_slices(
        nodes, "vector", "cell array<int>, load bigint", partitioner.cell_loads
    )
    cells = loads.groupBy("cell").agg(
        F.ceil(F.sum("load") / block_values).alias("blocks")
    )
    packed = map_slices(
        nodes,
        "vector",
        "cell array<int>, node bigint, records binary",
        partitioner.packs,
    )
    packed = packed.join(
        materialize(cells.filter("blocks > 1")), "cell", "left"
    ).fillna({"blocks": 1})
    salt = pmod(xxhash64("node"), col("blocks"))
    edges = compute_edges_by_tile(
        replicate_to_tiles(packed, salt, lit(0), col("blocks") - 1),
        partitioner.link_tile,
    )
    is_canonical = (col("id") == col("component_id")).alias("kept")
    clustered = assign_component_ids(node_map, resolve_components(edges), edges)
    return clustered.select(
        col("id").alias(id_col), "n_links", "component_id", is_canonical
    )
