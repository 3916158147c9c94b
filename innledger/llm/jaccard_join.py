"""Exact n-gram Jaccard similarity self-join, implemented as a prefix-tree join.

1. A single scan computes the size and digest of every shingle set, and counts all shingles in a
   fixed-size table that defines the global order, rarest first. Identical sets become one node.
2. Each node emits postings for the prefix of its ordered set. Similar sets share several prefix
   shingles (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012), so most nodes are pruned
   here and their texts are never shuffled.
3. Nodes that share a prefix shingle are grouped into a cell keyed by their smallest node id. Near
   duplicates mostly agree on that id, so a text is replicated to a few cells, not once per shingle.
4. Each tile of a cell indexes one block's sets in a prefix tree and probes it with the other block.
5. In a large cell only adjacent blocks are compared at first, which connects a near-duplicate group
   in linear time. Nodes outside the cell's largest component are then compared with all the others.

The shingle order affects only performance. Shingles are compared by 59-bit hashes.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from innledger.llm.batches import (
    map_batches,
    map_slices,
    worker_singleton,
    iter_slices,
    sanitize_text,
)
from innledger.llm.set_trie import ProbeBatch, SetTrie
from innledger.llm.shingles import (
    NUM_COUNTERS,
    compute_frequency_classes,
    build_shingle_sets,
)
from innledger.llm.sieve import BloomFilter, deduplicate_by_id, exclude_keys
from innledger.llm.tiles import (
    replicate_to_tiles,
    assign_component_ids,
    resolve_components,
    compute_edges_by_tile,
    aggregate_edges,
    assign_node_ids,
)
from innledger.operators.skew import join_aggregate
from innledger.sources.workspace import materialize

BLOCK_SHINGLES = 1 << 18

# Fixed cost added to each set's shingle count, which bounds the number of sets in a block.
_SET_OVERHEAD = 256
_SMALL_BLOCKS_PER_BLOCK = 8
_STRIPES = 256


def cluster_by_jaccard_similarity(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_links: bool = False,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each document's integer id, ``n_shingles`` and ``component_id``.

    Two documents share an edge if the Jaccard similarity of their sets of ``width``-word shingles
    is at least ``threshold``, in exact arithmetic. ``component_id`` is the smallest id in the
    connected component. A null or blank text has an empty set and no edges. Rows are deduplicated
    by id, keeping the text that sorts last; rows with a null id cannot be identified and are
    dropped. Other columns are ignored. A task holds two blocks of about ``block_shingles`` each.

    ``count_links`` adds each document's edge count as ``n_links``. This requires finding every
    edge, which is quadratic in a group of near duplicates, but not of exact duplicates.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(
        col(id_col).cast("long").alias("node"), sanitize_text(text_col).alias("text")
    )
    texts = deduplicate_by_id(texts, "node", [desc("text")])

    set_stats, frequency_classes = _compute_shingle_stats(texts, width)
    doc_nodes = assign_node_ids(set_stats)
    get_frequency_classes = worker_singleton(
        docs.sparkSession, np.asarray, frequency_classes
    )

    def build_ordered_sets(values: pa.Array) -> list[np.ndarray]:
        return build_shingle_sets(values, width, get_frequency_classes())

    duplicate_ids = doc_nodes.where(col("id") != col("node")).select("id")
    members = _assign_cells(
        exclude_keys(texts, "node", duplicate_ids), build_ordered_sets, exact_threshold
    )
    nodes = doc_nodes.where(col("id") == col("node")).drop("id")
    members = materialize(members.join(nodes, "node")).withColumn(
        "cell", explode("cells")
    )
    small_block_shingles = block_shingles // _SMALL_BLOCKS_PER_BLOCK + 1
    members = _drop_singleton_cells(
        members, block_shingles if count_links else small_block_shingles
    )
    candidate_texts, _ = BloomFilter(members.select("node")).split(texts, col("node"))

    def find_edges(tiles: DataFrame) -> DataFrame:
        return compute_edges_by_tile(
            tiles.join(candidate_texts, "node"),
            partial(_compute_tile_edges, build_ordered_sets, exact_threshold),
        )

    if count_links:
        edges = find_edges(
            replicate_to_tiles(members, _block_id("blocks"), lit(0), col("blocks") - 1)
        )
        clustered = assign_component_ids(doc_nodes, resolve_components(edges), edges)
    else:
        clustered = assign_component_ids(
            doc_nodes, _compute_components(members, find_edges, block_shingles)
        )
    count_cols = ["n_links"] if count_links else []
    return clustered.select(
        col("id").alias(id_col), "n_shingles", "component_id", *count_cols
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the unmodified row with the smallest id in each cluster, and all rows with a null id."""
    unique_docs = deduplicate_by_id(docs, id_col, [sanitize_text(text_col).desc()])
    clusters = cluster_by_jaccard_similarity(
        unique_docs, width, threshold, id_col, text_col
    )
    doc_id = col(id_col).cast(docs.schema[id_col].dataType)
    duplicate_ids = materialize(
        clusters.where(col(id_col) != col("component_id")).select(doc_id)
    )
    return exclude_keys(unique_docs, id_col, duplicate_ids).union(
        docs.where(col(id_col).isNull())
    )


def _compute_shingle_stats(
    texts: DataFrame, width: int
) -> tuple[DataFrame, np.ndarray]:
    """Compute each set's ``(id, n_shingles, digest)`` and the frequency classes in one scan."""
    schema_ddl = (
        "id bigint, n_shingles bigint, digest binary, stripe int, counters binary"
    )
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(NUM_COUNTERS, np.uint32)
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                sets = build_shingle_sets(batch["text"][row_slice], width)
                np.add.at(counters, np.concatenate(sets) % NUM_COUNTERS, np.uint32(1))
                digests = [
                    xxh3_128_digest(shingles) if len(shingles) else None
                    for shingles in sets
                ]
                stat_columns = [batch["node"][row_slice], list(map(len, sets)), digests]
                yield pa.record_batch(
                    stat_columns + [[None] * len(sets)] * 2, schema=schema
                )
        if counters.any():
            stripes = [
                zlib.compress(stripe, 1) for stripe in counters.reshape(_STRIPES, -1)
            ]
            null_columns = [[None] * _STRIPES] * 3
            yield pa.record_batch(
                [*null_columns, range(_STRIPES), stripes], schema=schema
            )

    def sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(NUM_COUNTERS // _STRIPES, np.int64))
        for batch in batches:
            for stripe, compressed in zip(
                batch["stripe"].to_pylist(), batch["counters"]
            ):
                totals[stripe] += np.frombuffer(
                    zlib.decompress(compressed.as_py()), np.uint32
                )
        for stripe, total in totals.items():
            yield pa.record_batch(
                {"stripe": [stripe], "total": [total.astype("f4").tobytes()]}
            )

    stats = materialize(map_batches(texts, compute_partition_stats, schema_ddl))
    stripes = stats.where(col("stripe").isNotNull()).select("stripe", "counters")
    totals = map_batches(
        stripes.repartition("stripe"), sum_stripes, "stripe bigint, total binary"
    )
    counters = np.zeros((_STRIPES, NUM_COUNTERS // _STRIPES), np.float32)
    for stripe, total in totals.collect():
        counters[stripe] = np.frombuffer(total, np.float32)
    set_stats = stats.where(col("id").isNotNull()).select("id", "n_shingles", "digest")
    return set_stats, compute_frequency_classes(counters.ravel())


def _assign_cells(texts: DataFrame, ordered_sets: Callable, bar: Fraction) -> DataFrame:
    """Return the sorted ``cells`` of each ``node`` that may have an edge at threshold ``bar``."""

    def min_overlap(sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * bar.numerator // bar.denominator)

    def min_prefix_overlap(sizes: np.ndarray) -> np.ndarray:
        """Return how many prefix shingles a set must share with a similar set at least as large."""
        return np.minimum(min_overlap(sizes), 2 + sizes // 25)

    def emit_postings(batch: pa.RecordBatch) -> Iterator[list]:
        sets = ordered_sets(batch["text"])
        sizes = np.array([len(shingles) for shingles in sets])
        lengths = sizes - min_overlap(sizes) + min_prefix_overlap(sizes)
        prefixes = np.concatenate(
            [shingles[:length] for shingles, length in zip(sets, lengths)]
        )
        min_matches = min_prefix_overlap(min_overlap(sizes)).astype(np.int32)
        yield [
            prefixes,
            batch["node"].to_numpy().repeat(lengths),
            min_matches.repeat(lengths),
        ]

    postings = materialize(
        map_slices(texts, "text", "shingle long, node long, needs int", emit_postings)
    )
    shingle_cells = postings.groupBy("shingle").agg(
        F.min("node").alias("cell"), count("*").alias("posters")
    )
    shingle_cells = materialize(shingle_cells.where(col("posters") > 1))
    candidate_postings, _ = BloomFilter(shingle_cells.select("shingle")).split(
        postings, col("shingle")
    )

    # A similar pair only needs to match on one shingle, so each set skips its most frequent ones.
    frequency_window = Window.partitionBy("node").orderBy(desc("posters"), "shingle")
    return (
        candidate_postings.join(shingle_cells, "shingle")
        .withColumn("place", row_number().over(frequency_window))
        .where(col("place") >= col("needs"))
        .groupBy("node")
        .agg(array_sort(collect_set("cell")).alias("cells"))
    )


def _required_block_count(block_shingles: int) -> Column:
    total_size = F.sum(col("n_shingles") + _SET_OVERHEAD)
    return least(ceil(total_size / block_shingles), count("*"))


def _block_id(block_count_col: str) -> Column:
    return pmod(xxhash64("node"), col(block_count_col))


def _drop_singleton_cells(members: DataFrame, block_shingles: int) -> DataFrame:
    """Keep the members of multi-node cells and add each cell's block count as ``blocks``."""
    block_count = _required_block_count(block_shingles).alias("blocks")
    cell_stats = members.groupBy("cell").agg(block_count, count("*").alias("nodes"))
    return materialize(
        join_aggregate(members, cell_stats.where("nodes > 1").drop("nodes"), ["cell"])
    )


def _compute_components(
    members: DataFrame, find_edges: Callable, block_shingles: int
) -> DataFrame:
    """Compute exact connected components, skipping further comparisons in a cell's largest one."""
    block = _block_id("blocks")
    last_block = col("blocks") - 1
    edges = find_edges(
        replicate_to_tiles(
            members, block, greatest(block - 1, lit(0)), least(block + 1, last_block)
        )
    )
    large_cell_members = members.where(col("blocks") > 2).drop("blocks")
    if large_cell_members.isEmpty():
        return resolve_components(edges)

    components = materialize(resolve_components(edges))
    labelled = large_cell_members.join(components, "node", "left")
    labelled = labelled.withColumn("component_id", coalesce("component_id", "node"))
    component_size = F.sum(col("n_shingles") + _SET_OVERHEAD).alias("load")
    cell_stats = (
        labelled.groupBy("cell", "component_id")
        .agg(component_size)
        .groupBy("cell")
        .agg(
            F.max(struct("load", "component_id"))["component_id"].alias("largest"),
            ceil(F.max("load") / block_shingles).alias("inner"),
            ceil((F.sum("load") - F.max("load")) / block_shingles).alias("outer"),
        )
    )
    unresolved = materialize(
        join_aggregate(labelled, cell_stats.where(col("outer") > 0), ["cell"])
    )
    if unresolved.isEmpty():
        return components
    in_largest = col("component_id") == col("largest")
    outer_blocks = col("outer")
    block = when(in_largest, outer_blocks + _block_id("inner")).otherwise(
        _block_id("outer")
    )
    last_block = (
        when(in_largest, outer_blocks).otherwise(outer_blocks + col("inner")) - 1
    )
    new_edges = find_edges(replicate_to_tiles(unresolved, block, lit(0), last_block))
    return (
        components
        if new_edges.isEmpty()
        else resolve_components(edges.union(new_edges))
    )


def _compute_tile_edges(
    ordered_sets: Callable, bar: Fraction, tile: pa.RecordBatch
) -> np.ndarray:
    columns = (tile[name].to_numpy() for name in ("node", "copies", "side"))
    return aggregate_edges(*columns, partial(_find_links, ordered_sets, bar, tile))


def _find_links(
    ordered_sets: Callable,
    bar: Fraction,
    tile: pa.RecordBatch,
    left: np.ndarray,
    right: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a tile's pairs with similarity at least ``bar``, except those in one known component.

    Each pair is compared only in the first cell that contains both of its nodes.
    """
    pair_mask = (
        left[:, None] < right
        if left is right
        else np.ones((len(left), len(right)), bool)
    )
    if "component_id" in tile.column_names:
        component_ids = tile["component_id"].to_numpy()
        pair_mask &= component_ids[left, None] != component_ids[right]
    current_cell = tile["cell"][0].as_py()
    cells = tile["cells"].to_pylist()
    earlier_cell_indices = defaultdict(lambda: ([], []))
    for side, rows in enumerate((left, right)):
        for index, row in enumerate(rows.tolist()):
            for cell in cells[row][: cells[row].index(current_cell)]:
                earlier_cell_indices[cell][side].append(index)
    for indices in earlier_cell_indices.values():
        pair_mask[np.ix_(*indices)] = False
    if not pair_mask.any():
        return
    sets = ordered_sets(tile["text"])
    trie = SetTrie([sets[row] for row in left])
    probes = ProbeBatch([sets[row] for row in right])
    for left_index, right_indices in trie.join(probes, bar, pair_mask):
        yield np.full(len(right_indices), left[left_index]), right[right_indices]
