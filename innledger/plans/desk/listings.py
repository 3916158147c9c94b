"""Row-level listings of guests, bookings and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, greatest, lit

from innledger.functions.dates import (
    TimestampLike,
    current_datetime,
    in_period,
    timestamp_literal,
    whole_months,
)
from innledger.functions.money import cast_to_total_type, money_per
from innledger.functions.stays import Stay
from innledger.operators.pricing import list_amount, with_prices
from innledger.operators.spelling import canonicalize_spellings
from innledger.plans.ingest.audit_log import log_details
from innledger.plans.reports.revenue import SALES_END, SALES_START
from innledger.plans.rooms.availability import DEFAULT_CHECKIN, DEFAULT_CHECKOUT
from innledger.schema import PAYMENTS
from innledger.sources.tables import Source, open_tables

PAYMENT_VIEW = "payment_journal"


def all_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return all payments as stored."""
    return open_tables(spark, source)["payments"]


def payments_in_period(
    spark: SparkSession,
    source: Source,
    start: TimestampLike = SALES_START,
    end: TimestampLike = SALES_END,
) -> DataFrame:
    """Return payments from ``start`` to ``end`` inclusive, as used by the sales summary."""
    return all_payments(spark, source).filter(
        in_period(col("payment_date"), start, end)
    )


def payment_journal(spark: SparkSession, source: Source) -> DataFrame:
    """Register and return a temp view of all payments with their type name, for use from SQL."""
    db = open_tables(spark, source)
    payments_with_type = db["payments"].join(
        db["payment_type"], "paymenttype_id", "left"
    )
    payments_with_type.select(
        *PAYMENTS.columns, "paymenttype_name"
    ).createOrReplaceTempView(PAYMENT_VIEW)
    return spark.table(PAYMENT_VIEW)


def largest_payments(spark: SparkSession, source: Source, n: int = 10) -> DataFrame:
    """Return the top ``n`` payments by amount, breaking ties by lowest id."""
    return all_payments(spark, source).orderBy(desc("amount"), "payment_id").limit(n)


def contact_list(
    spark: SparkSession, source: Source, name: str = "All guests"
) -> DataFrame:
    """Return customer contact details using the invoice column names, labelled with ``name``."""
    return open_tables(spark, source)["customers"].select(
        lit(name).alias("ListName"),
        "customer_id",
        col("first_name").alias("FirstName"),
        col("last_name").alias("LastName"),
        "email",
        col("phone_number").alias("PhoneNumber"),
    )


def customer_origins(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's raw origin and its canonical spelling."""
    customers = open_tables(spark, source)["customers"]
    origins = customers.select(
        "customer_id", "origin", col("origin").alias("origin_group")
    )
    return canonicalize_spellings(origins, "origin_group")


def bookers_who_never_paid(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers who have a reservation but have never made a payment."""
    db = open_tables(spark, source)
    bookers = db["reservations"].select("customer_id").distinct()
    payers = db["payments"].select("customer_id").distinct()
    return (
        db["customers"]
        .join(bookers, "customer_id", "left_semi")
        .join(payers, "customer_id", "left_anti")
        .select("customer_id", "first_name", "last_name", "email")
    )


def booking_details(spark: SparkSession, source: Source) -> DataFrame:
    """Return reservations inner-joined to their customer, room, service and item details."""
    db = open_tables(spark, source)
    return (
        db["reservations"]
        .join(db["rooms"], "room_id")
        .join(db["customers"], "customer_id")
        .join(db["services"], "service_id")
        .join(db["reservationitems"], "reservation_item_id")
        .select(
            "reservation_id",
            "first_name",
            "last_name",
            "room_number",
            "room_type",
            "service_name",
            "reservation_item_name",
            *Stay.of(),
        )
    )


def booking_confirmations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the audit log confirmation text for each reservation."""
    reservations = open_tables(spark, source)["reservations"]
    return reservations.select("reservation_id", log_details().alias("log_details"))


def booking_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Price each reservation at current rates, including the cost per night actually stayed.

    The cost per night stayed is null if the stay spans no calendar night.
    """
    db = open_tables(spark, source)
    nightly_price = col("room_price") + col("service_price") + col("item_price")
    return with_prices(db["reservations"], db).select(
        "reservation_id",
        cast_to_total_type(nightly_price).alias("nightly_price"),
        list_amount().alias("list_amount"),
        money_per(list_amount(), greatest(Stay.of().nights, lit(0))).alias(
            "per_night_stayed"
        ),
    )


def booking_notice(spark: SparkSession, source: Source) -> DataFrame:
    """Return each reservation's lead time in whole months; negative if booked after check-in."""
    months_ahead = whole_months(col("reservation_date"), col("checkin_date"))
    reservations = open_tables(spark, source)["reservations"]
    return reservations.select("reservation_id", months_ahead.alias("months_ahead"))


def doubtful_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return reservations made after check-in, or with a nonzero duration but no charged nights."""
    stay = Stay.of()
    is_backdated = col("reservation_date") > stay.checkin
    is_uncharged = (col("number_of_stay") <= 0) & (stay.checkin != stay.checkout)
    anomalies = open_tables(spark, source)["reservations"].filter(
        is_backdated | is_uncharged
    )
    return anomalies.select(
        "reservation_id", "reservation_date", "number_of_stay", *stay
    )


def blocking_stays(
    spark: SparkSession,
    source: Source,
    checkin: TimestampLike = DEFAULT_CHECKIN,
    checkout: TimestampLike = DEFAULT_CHECKOUT,
) -> DataFrame:
    """Return reservations that make their room unavailable for the requested stay."""
    has_conflict = Stay(
        timestamp_literal(checkin), timestamp_literal(checkout)
    ).conflicts_with(Stay.of())
    reservations = open_tables(spark, source)["reservations"]
    return reservations.filter(has_conflict).select(
        "reservation_id", "room_id", *Stay.of()
    )


def guests_in_house(
    spark: SparkSession, source: Source, now: TimestampLike | None = None
) -> DataFrame:
    """Return stays in progress at ``now`` (default: current time), with that time as ``as_of``."""
    stay, as_of = Stay.of(), current_datetime(now)
    return (
        open_tables(spark, source)["reservations"]
        .filter((stay.checkin <= as_of) & (as_of < stay.checkout))
        .select("reservation_id", "customer_id", "room_id", as_of.alias("as_of"))
    )


def reviews_with_location(spark: SparkSession, source: Source) -> DataFrame:
    """Return reviews of existing reservations, with the reservation's location and room."""
    db = open_tables(spark, source)
    reviews = db["reviews"].select("review_id", "reservation_id", "rating").distinct()
    return reviews.join(db["reservations"], "reservation_id").select(
        "review_id", "reservation_id", "rating", "reservation_location", "room_id"
    )
