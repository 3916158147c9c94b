"""Connected components by iterative graph contraction.

Each pass merges every node into its lowest-hashed neighbour, shrinking the graph by a constant
factor regardless of path length (Łącki, Mirrokni and Włodarczyk, "Connected Components
at Scale via Local Contractions", 2018). Once the graph fits in one task, union-find finishes it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from innledger.operators.scans import fold_groups
from innledger.operators.skew import MAX_ROWS_PER_TASK, join_aggregate
from innledger.sources.workspace import materialize, scratch_scope


def build_edges_by_shared_value(
    df: DataFrame, node_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Build edges ``(a, b)`` connecting all nodes that match on ``value_cols``.

    Each node links only to its group's smallest, so a value shared by n nodes yields n - 1 edges.
    """
    groups = df.groupBy(*value_cols).agg(
        F.min(node_col).alias("a"), F.max(node_col).alias("_last")
    )
    shared_values = groups.filter(col("a") < col("_last"))
    edges = join_aggregate(df, shared_values, value_cols).select(
        "a", col(node_col).alias("b")
    )
    return edges.filter(col("a") != col("b"))


def connected_components(
    edges: DataFrame, task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return each ``node`` in the edges ``(a, b)`` with its ``component`` and component ``size``.

    A component is identified by its smallest node. Self-loops are ignored.
    """
    with scratch_scope(edges.sparkSession) as keep:
        labels = keep(_label_components(edges, task_rows, depth=0))
    components = labels.groupBy("name").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_aggregate(labels, components, ["name"]).drop("name")


def _label_components(edges: DataFrame, task_rows: int, depth: int) -> DataFrame:
    """Label each ``node`` with a ``name`` that uniquely identifies its component."""
    normalized = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    edges = materialize(normalized.filter(col("a") < col("b")).distinct())
    if edges.count() <= task_rows:
        single_group = edges.withColumn("graph", lit(0))
        schema = "node bigint, name bigint"
        return fold_groups(single_group, ["graph"], ["a", "b"], _union_find, schema)

    def hash_node(node_col: str):
        return xxhash64(lit(depth), node_col)

    merge_target = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), merge_target.alias("into")
    )
    merges = materialize(
        endpoints.groupBy("node").agg(min_by("into", hash_node("into")).alias("into"))
    )
    contracted = (
        edges.join(merges.toDF("a", "new_a"), "a")
        .join(merges.toDF("b", "new_b"), "b")
        .select(col("new_a").alias("a"), col("new_b").alias("b"))
    )
    labels = materialize(_label_components(contracted, task_rows, depth + 1)).toDF(
        "into", "name"
    )
    joined = merges.join(labels, "into", "left")
    return joined.select("node", coalesce("name", "into").alias("name"))


def _union_find(edges: Iterator[tuple]) -> list[tuple]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for a, b in edges:
        smaller, larger = sorted((find_root(a), find_root(b)))
        parents[larger] = smaller
    return [(node, find_root(node)) for node in parents]
