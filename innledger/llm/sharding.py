"""Shards that each hold the corpus's mixture of sources, built with SQL functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, xxhash64

from innledger.llm.sampling import seeded_row_hash, uniform_hash
from innledger.operators.numbering import number_rows
from innledger.operators.skew import join_aggregate
from innledger.sources.workspace import materialize


def assign_shards(
    rows: DataFrame,
    n_shards: int,
    source_col: str = "source",
    id_col: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add ``shard`` and the gapless ``slot`` in it, by proportional stratified interleaving.

    The rows of each source are shuffled by a seeded hash of their id and ranked. Row r of n gets
    the fractional rank (r + u) / n, where the seeded phase u of its source keeps small sources
    from bunching. Sorting by it spreads every source evenly, and the order is cut into runs whose
    row counts are at most one apart. So each shard, and each stretch of a shard, has the mixture
    of the whole. Both rankings are range sorts, which split a hot source over many tasks.

    Every row gets a slot of its own. Rows with a null or the same id are ordered by a seeded hash
    of all their columns, so their places never depend on partitioning, and a hot id is split too.
    Equal texts are dealt out like any other rows. Null is a source like any other. With fewer rows
    than shards, some shards are empty. Columns named ``shard`` or ``slot`` are replaced and all
    others are carried through both sorts, so pass only those you need.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    shuffled = rows.select(
        col(source_col).alias("source"),
        xxhash64(lit(seed), id_col).alias("draw"),
        seeded_row_hash(seed).alias("tie"),
        struct("*").alias("row"),
    )
    ranked = number_rows(shuffled, ["source", "draw", "tie"], "rank")
    sources = ranked.groupBy("source").agg(
        F.min("rank").alias("first"), count("*").alias("n")
    )
    fraction = (col("rank") - col("first") + uniform_hash(seed, "source")) / col("n")
    spread = join_aggregate(ranked, materialize(sources), ["source"])
    spread = spread.select(fraction.alias("fraction"), "rank", "row")
    interleaved = number_rows(spread, ["fraction", "rank"], "place")

    total = max(interleaved.count(), 1)
    shard = f"((place - 1) * {n_shards:d} div {total})"
    slot = f"place - 1 - ({shard} * {total} + {n_shards - 1}) div {n_shards}"
    placed = col("row").withField("shard", expr(shard).cast("int"))
    return interleaved.select(placed.withField("slot", expr(slot)).alias("row")).select(
        "row.*"
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the result of :func:`assign_shards` into a new folder, one subfolder per shard.

    A shard's files, taken by name, hold its rows in slot order; a large shard has many files.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(folder)
