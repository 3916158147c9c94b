"""Reconcile the stored audit log with the reservations table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    regexp_extract,
    when,
)

from innledger.operators.skew import join_aggregate
from innledger.plans.ingest.audit_log import LOG_DETAILS_TEMPLATE, LOG_MESSAGE
from innledger.sources.tables import Source, open_tables
from innledger.sources.workspace import materialize

_BOOKING_LOG_PATTERN = rf"\A{LOG_DETAILS_TEMPLATE}\z".replace("{}", "(-?[0-9]+)")


def reconcile_audit_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return unlogged reservations and malformed, duplicate, stale or orphaned log entries."""
    db = open_tables(spark, source)
    parsed_columns = [
        regexp_extract("log_details", _BOOKING_LOG_PATTERN, group)
        .try_cast("long")
        .alias(name)
        for group, name in enumerate(["reservation_id", "logged_room_id"], start=1)
    ]
    booking_log = db["stored_log"].filter(col("msg") == LOG_MESSAGE)
    entries = materialize(
        booking_log.select(col("log_id").alias("row_key"), *parsed_columns)
    )
    parsed_entries = entries.dropna()
    malformed_entries = entries.filter(
        isnull("reservation_id") | isnull("logged_room_id")
    )
    reservations = db["reservations"].select("reservation_id", "room_id")

    # Aggregate per reservation first, so only mismatches are joined back to the log entries.
    log_summary = parsed_entries.groupBy("reservation_id").agg(
        F.min("row_key").alias("first_line"),
        when(count("*") == 1, F.min("logged_room_id")).alias("only_room"),
    )
    is_consistent = coalesce(col("only_room") == col("room_id"), lit(False))
    mismatches = materialize(
        log_summary.join(reservations, "reservation_id", "full").filter(~is_consistent)
    )
    finding = (
        when(col("reservation_id").isNull(), "unreadable")
        .when(col("room_id").isNull(), "unknown_reservation")
        .when(col("row_key") > col("first_line"), "repeated")
        .when(col("logged_room_id") != col("room_id"), "room_differs")
        .when(col("first_line").isNull(), "unlogged")
    )
    candidates = (
        join_aggregate(parsed_entries, mismatches, ["reservation_id"])
        .unionByName(malformed_entries.select("row_key"), allowMissingColumns=True)
        .unionByName(mismatches.filter(isnull("first_line")), allowMissingColumns=True)
    )
    return candidates.select(
        when(isnull("row_key"), "reservations")
        .otherwise("stored_log")
        .alias("table_name"),
        coalesce("row_key", "reservation_id").alias("row_key"),
        finding.alias("finding"),
        "reservation_id",
        "logged_room_id",
        "room_id",
    ).dropna(subset=["finding"])
