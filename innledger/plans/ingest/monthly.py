"""Resumable ingestion of a booking request backlog in monthly batches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from innledger.functions.dates import month_start
from innledger.plans.ingest.ledger import Ledger
from innledger.plans.ingest.reservations import (
    process_reservation_requests,
    build_reservation_tables,
)
from innledger.plans.ingest.verdicts import ACCEPTED, UNAVAILABLE
from innledger.schema import LOG, RESERVATIONS
from innledger.sources.tables import Source, Tables, union_all
from innledger.sources.workspace import materialize


def _with_batch_month(requests: DataFrame) -> tuple[DataFrame, list[date]]:
    """Return the requests with a ``batch_month`` column, and its sorted distinct values."""
    requests = requests.withColumn("batch_month", month_start(col("received_at")))
    return requests, sorted(
        row[0] for row in requests.select("batch_month").distinct().collect()
    )


def _build_pending_batches(ledger: Ledger) -> dict[str, Tables]:
    """Build the output tables for each month with unprocessed requests, oldest first.

    All months are processed together, ordered by month and then ``seq``. This gives the same
    results as processing them one at a time, but reads the stored tables only once.
    """
    pending, months = _with_batch_month(
        ledger.undecided(RESERVATIONS, ledger["reservation_requests"])
    )
    if not months:
        return {}
    processed = materialize(
        process_reservation_requests(ledger, pending, ["batch_month", "seq"])
    )
    return {
        str(m): build_reservation_tables(processed.filter(col("batch_month") == m))
        for m in months
    }


def compute_monthly_totals(ledger: Ledger, months: list[date]) -> DataFrame:
    """Summarize the reservation, log and quarantine rows written by each monthly batch."""

    def read_batch_output(month: date | None) -> DataFrame:
        results = ledger.verdicts(RESERVATIONS, str(month)).select(
            "status", "reservation_id"
        )
        log_ids = ledger.journal.read("log", LOG.struct, str(month)).select("log_id")
        combined = results.unionByName(log_ids, allowMissingColumns=True)
        return combined.withColumn("batch_month", lit(month).cast("date"))

    status = col("status")
    return (
        union_all(map(read_batch_output, months or [None]))
        .groupBy("batch_month")
        .agg(
            count_if(~status.isin(ACCEPTED, UNAVAILABLE)).alias("invalid_rows"),
            count_if(status == UNAVAILABLE).alias("unavailable_rows"),
            count("reservation_id").alias("stored_rows"),
            count("log_id").alias("log_rows"),
            F.min("reservation_id").alias("first_id"),
            F.max("reservation_id").alias("last_id"),
        )
    )


def ingest_reservations_by_month(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Ingest the booking requests not yet recorded in ``output``, in monthly batches.

    Late-arriving requests are written in an additional commit under their month's batch name.
    """
    ledger = Ledger(spark, source, output)
    with ledger.journal.writing():
        for batch, tables in _build_pending_batches(ledger).items():
            ledger.journal.commit(batch, tables)
        return compute_monthly_totals(
            ledger, _with_batch_month(ledger["reservation_requests"])[1]
        )


def resume_reservation_ingest(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Simulate a failure of the monthly ingest between two table writes, then resume it.

    The run stops in the middle month, after writing its reservations but before writing its log.
    A second run resumes from the state on disk, and a third is a no-op. If the totals match an
    uninterrupted run, the storage system provides the guarantees the ingest needs.
    """
    ledger = Ledger(spark, source, output)
    batches = list(_build_pending_batches(ledger).items())
    if batches:
        *earlier_batches, (interrupted_batch, interrupted_tables) = batches[
            : len(batches) // 2 + 1
        ]
        for batch, tables in earlier_batches:
            ledger.journal.commit(batch, tables)
        ledger.journal.stage(
            interrupted_batch, {"reservations": interrupted_tables["reservations"]}
        )
    ingest_reservations_by_month(spark, source, ledger.journal.folder)
    return ingest_reservations_by_month(spark, source, ledger.journal.folder)
