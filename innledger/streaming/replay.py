"""Replay stored tables through a streaming job to test it before deployment.

Rows arrive unmodified in several deliveries. The job is stopped and restarted from its
checkpoint before the last delivery.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, rand
from pyspark.sql.streaming import StreamingQuery

from innledger.schema import Table
from innledger.sources import files
from innledger.sources.tables import Tables
from innledger.sources.workspace import new_scratch_folder, run_concurrently
from innledger.streaming.runner import read_landing_stream

DEFAULT_DELIVERY_COUNT = 3


def replay(
    spark: SparkSession,
    db: Tables,
    tables: list[Table],
    start_query: Callable[..., StreamingQuery],
    delivery_count: int = DEFAULT_DELIVERY_COUNT,
    in_order_of: str | None = None,
) -> None:
    """Run ``start_query(*streams)`` until all rows of ``tables`` are processed.

    With ``in_order_of``, deliveries are range-partitioned by that column. Otherwise rows are
    assigned randomly, so duplicates may arrive in different deliveries.
    """
    folder = new_scratch_folder(spark)

    def stage_deliveries(table: Table) -> None:
        df = db[table.name]
        with_delivery = df.withColumn(
            "delivery", _delivery_index(df, delivery_count, in_order_of)
        )
        with_delivery.write.partitionBy("delivery").parquet(
            f"{folder}/waiting/{table.name}"
        )

    def move_to_landing(delivery_index: int) -> None:
        for table in tables:
            partition_path = f"{table.name}/delivery={delivery_index}"
            if files.exists(spark, f"{folder}/waiting/{partition_path}"):
                files.move(
                    spark,
                    f"{folder}/waiting/{partition_path}",
                    f"{folder}/landing/{partition_path}",
                )

    run_concurrently(spark, [partial(stage_deliveries, table) for table in tables])
    for delivery_indices in (range(delivery_count - 1), [delivery_count - 1]):
        query = start_query(
            *[
                read_landing_stream(spark, f"{folder}/landing/{t.name}", t)
                for t in tables
            ]
        )
        try:
            for delivery_index in delivery_indices:
                move_to_landing(delivery_index)
                query.processAllAvailable()
                # The first call can return early if its file listing began before the delivery.
                query.processAllAvailable()
        finally:
            query.stop()


def _delivery_index(df: DataFrame, delivery_count: int, order: str | None) -> Column:
    if order is None or delivery_count == 1:
        return floor(rand(seed=0) * delivery_count)
    boundaries = df.approxQuantile(
        order, [n / delivery_count for n in range(1, delivery_count)], 0.01
    )
    return sum(((col(order) > boundary).cast("int") for boundary in boundaries), lit(0))
