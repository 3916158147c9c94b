"""Audit log with one entry for every stored reservation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from innledger.functions.dates import TimestampLike, current_datetime
from innledger.operators.numbering import number_rows
from innledger.plans.ingest.ledger import Ledger
from innledger.schema import LOG
from innledger.sources.tables import Source

# Downstream log consumers depend on this exact text.
LOG_MESSAGE = "Room Reserved"
LOG_DETAILS_TEMPLATE = "Room Reserved - Reservation ID: {}, Room ID: {}"


def log_details() -> Column:
    """Build the log details expression for a reservation row."""
    prefix, separator, _ = LOG_DETAILS_TEMPLATE.split("{}")
    reservation_id, room_id = (
        col(key).cast("string") for key in ("reservation_id", "room_id")
    )
    return concat(lit(prefix), reservation_id, lit(separator), room_id)


def log_rows(
    reservations: DataFrame, log_id: Column, now: TimestampLike | None = None
) -> DataFrame:
    """Build the log rows for a batch, all timestamped with ``now`` (default: current time)."""
    return reservations.select(
        log_id.alias("log_id"),
        log_details().alias("log_details"),
        lit(LOG_MESSAGE).alias("msg"),
        current_datetime(now).alias("log_timestamp"),
    )


def build_audit_log_rows(
    reservations: DataFrame, id_offset: int = 0, now: TimestampLike | None = None
) -> DataFrame:
    """Build log rows with consecutive ids from ``id_offset + 1``, in reservation id order."""
    reservation_keys = reservations.select("reservation_id", "room_id")
    numbered = number_rows(reservation_keys, ["reservation_id"], "place")
    return log_rows(numbered, col("place") + id_offset, now)


def reservation_audit_log(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch: str = "log-backfill",
    now: TimestampLike | None = None,
) -> DataFrame:
    """Backfill a log entry for every stored reservation, timestamped ``now`` or the current time.

    A rerun with the same ``batch`` appends only the entries missing from that batch.
    """
    ledger = Ledger(spark, source, output)
    journal = ledger.journal
    unlogged = ledger.source["reservations"]
    with journal.writing():
        if batch_exists := batch in journal.batches():
            existing_entries = journal.read("log", LOG.struct, batch)
            unlogged = unlogged.join(
                existing_entries, log_details() == col("log_details"), "left_anti"
            )
        if not batch_exists or not unlogged.isEmpty():
            max_log_id = ledger.largest_id(LOG) or 0
            journal.commit(
                batch, {"log": build_audit_log_rows(unlogged, max_log_id, now)}
            )
        return journal.read("log", LOG.struct, batch)
