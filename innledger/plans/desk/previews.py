"""Dry runs of individual insert steps, to preview how a feed is processed. Nothing is written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from innledger.functions.dates import parse_datetime
from innledger.functions.stays import Stay
from innledger.operators.conflicts import find_blocking_pairs
from innledger.operators.pricing import (
    PRICING_COLUMNS,
    default_payment_date,
    with_amount_due,
)
from innledger.operators.validation import checked_date
from innledger.plans.ingest.payments import date_mismatch
from innledger.plans.ingest.verdicts import is_accepted, apply_checks, refused_rows
from innledger.schema import PAYMENTS
from innledger.sources.tables import Source, conform_columns, open_tables


def _load_requests_with_reservation_date(
    spark: SparkSession, source: Source
) -> DataFrame:
    db = open_tables(spark, source)
    requests = (
        db["payment_requests"]
        .select("seq", "reservation_id", "payment_date")
        .distinct()
    )
    reservation_dates = db["reservations"].select("reservation_id", "reservation_date")
    return requests.join(reservation_dates, "reservation_id", "left")


def payment_drafts(spark: SparkSession, source: Source) -> DataFrame:
    """Conform the four sender-supplied id columns to the payment schema, with null date and amount."""
    id_columns = ["paymenttype_id", "reservation_id", "customer_id", "payment_id"]
    requests = (
        open_tables(spark, source)["payment_requests"]
        .select("seq", *id_columns)
        .distinct()
    )
    return conform_columns(requests.drop("seq"), PAYMENTS)


def payment_omissions(spark: SparkSession, source: Source) -> DataFrame:
    """Show how each payment request's three optional fields are handled, whether null or supplied."""

    def handling_label(column: str, if_null: str, otherwise: str) -> Column:
        return when(col(column).isNull(), if_null).otherwise(otherwise)

    field_handling = open_tables(spark, source)["payment_requests"].select(
        "seq",
        handling_label("payment_id", "generated", "checked").alias("id_is"),
        handling_label("payment_date", "copied", "checked").alias("date_is"),
        handling_label("amount", "computed", "replaced").alias("amount_is"),
    )
    return field_handling.distinct()


def payment_subjects(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the room, service, item and nights for each payment request; null if unmatched."""
    db = open_tables(spark, source)
    requests = db["payment_requests"].select("seq", "reservation_id").distinct()
    enriched = requests.join(db["reservations"], "reservation_id", "left")
    return enriched.select("seq", "reservation_id", *PRICING_COLUMNS)


def payment_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each payment request's computed amount and the supplied amount it would replace."""
    db = open_tables(spark, source)
    requests = (
        db["payment_requests"].select("seq", "reservation_id", "amount").distinct()
    )
    return with_amount_due(requests, db).select(
        "seq",
        "reservation_id",
        col("amount").alias("supplied_amount"),
        col("amount_due").alias("amount"),
    )


def payment_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each payment request's date, defaulting to the reservation date."""
    return _load_requests_with_reservation_date(spark, source).select(
        "seq",
        default_payment_date().alias("payment_date"),
        col("payment_date").isNotNull().alias("supplied"),
    )


def payment_date_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each request passes the check that payment and reservation dates match."""
    return apply_checks(
        _load_requests_with_reservation_date(spark, source), [date_mismatch()]
    ).select("seq", "payment_date", "reservation_date", is_accepted().alias("accepted"))


def payment_date_refusals(spark: SparkSession, source: Source) -> DataFrame:
    """Return payment requests that fail the date check, with the error reported to the sender."""
    validated = apply_checks(
        _load_requests_with_reservation_date(spark, source), [date_mismatch()]
    )
    return refused_rows(validated, ["seq", "reservation_id", "payment_date"])


def birth_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Show how each customer request's birth date is parsed; null if it is invalid."""
    raw_date = col("date_of_birth")
    requests = (
        open_tables(spark, source)["customer_requests"]
        .select("seq", raw_date)
        .distinct()
    )
    return requests.select(
        "seq",
        raw_date.alias("supplied_text"),
        parse_datetime(raw_date).alias("parsed_time"),
        checked_date(raw_date).alias("date_of_birth"),
    )


def clashes(spark: SparkSession, source: Source) -> DataFrame:
    """Pair each booking request with its conflicting reservations, showing the dates of both."""
    db = open_tables(spark, source)
    requests = (
        db["reservation_requests"].select("seq", "room_id", *Stay.of()).distinct()
    )
    reservations = db["reservations"].select("reservation_id", "room_id", *Stay.of())
    return find_blocking_pairs(requests, reservations).select(
        "new.seq",
        "new.room_id",
        col("new.checkin_date").alias("requested_checkin"),
        col("new.checkout_date").alias("requested_checkout"),
        "held.reservation_id",
        *Stay.of("held"),
    )
