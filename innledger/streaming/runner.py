"""Read a landing folder as a stream and apply each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from innledger.schema import Table
from innledger.sources.journal import Journal
from innledger.sources.tables import Tables
from innledger.sources.workspace import materialize, scratch_scope


def read_landing_stream(
    spark: SparkSession, landing_folder: str, table: Table, **options
) -> DataFrame:
    """Stream the Parquet folders moved into ``landing_folder``, using the declared schema."""
    return (
        spark.readStream.schema(table.struct)
        .options(**options)
        .parquet(f"{landing_folder}/*")
    )


def start_journaled_stream(
    stream: DataFrame,
    journal: Journal,
    process_batch: Callable[[DataFrame], Tables],
    output_mode: str = "append",
    **trigger,
) -> StreamingQuery:
    """Start a query that commits the tables returned by ``process_batch`` to ``journal``.

    After a failure, Spark retries the last micro-batch. The journal skips it if it was committed
    and otherwise hides its partial output, so a retry never reads rows from an earlier attempt.
    ``trigger`` takes the arguments of ``DataStreamWriter.trigger``.
    """
    spark = journal.spark

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Upstream stateful operators must run exactly once, even for a skipped batch.
            # Reading back in the caller's session also restores adaptive query execution.
            materialized = materialize(batch_df, spark)
            journal.apply_once(
                f"stream-{batch_id}", lambda: process_batch(materialized)
            )

    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{journal.folder}/_checkpoint")
        .foreachBatch(commit_batch)
    )
    return (writer.trigger(**trigger) if trigger else writer).start()
