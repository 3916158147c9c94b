"""Audit anomalies that pass insert validation or were introduced by later updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    when,
)

from innledger.functions.dates import month_start, seconds_between
from innledger.functions.money import cast_to_total_type, coalesce_zero, total
from innledger.functions.stays import Stay
from innledger.operators.pricing import list_amount, with_amount_due, with_prices
from innledger.operators.spelling import collation_window
from innledger.sources.tables import Source, open_tables, union_all


def payment_date_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return stored payments whose date differs from the reservation date, with the offset."""
    db = open_tables(spark, source)
    payment_date = col("payment_date")
    reservation_date = col("reservation_date")
    offset = seconds_between(reservation_date, payment_date).alias("offset_seconds")
    return (
        db["payments"]
        .join(db["reservations"], "reservation_id")
        .filter(payment_date != reservation_date)
        .select("payment_id", "reservation_id", payment_date, reservation_date, offset)
    )


def price_drift_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each month's stored payment amounts with amounts recomputed at current prices."""
    db = open_tables(spark, source)
    stored_amount = col("amount")
    current_amount = col("amount_due")
    return (
        with_amount_due(db["payments"], db)
        .groupBy(month_start(col("payment_date")).alias("payment_month"))
        .agg(
            count("*").alias("payment_count"),
            count_if(current_amount.isNull()).alias("unpriced_count"),
            count_if(stored_amount != current_amount).alias("changed_count"),
            coalesce_zero(total(when(current_amount.isNotNull(), stored_amount))).alias(
                "stored_amount"
            ),
            coalesce_zero(total(current_amount)).alias("current_amount"),
        )
        .withColumn(
            "drift", cast_to_total_type(col("current_amount") - col("stored_amount"))
        )
    )


def unsettled_reservations(spark: SparkSession, source: Source) -> DataFrame:
    """Return reservations with no payment or multiple payments, and the amounts involved.

    Every payment covers the full price, so any after a reservation's first is an overpayment.
    """
    db = open_tables(spark, source)
    payment_totals = (
        db["payments"]
        .groupBy("reservation_id")
        .agg(
            count("*").alias("payments"),
            total("amount").alias("paid"),
            min_by("amount", "payment_id").alias("first_amount"),
        )
    )
    payment_count = coalesce_zero("payments")
    unsettled = (
        db["reservations"]
        .join(payment_totals, "reservation_id", "left")
        .filter(payment_count != 1)
    )
    return with_prices(unsettled, db).select(
        "reservation_id",
        "customer_id",
        when(payment_count == 0, "unpaid").otherwise("paid_again").alias("status"),
        payment_count.alias("payment_count"),
        coalesce_zero("paid").alias("paid_amount"),
        list_amount().alias("list_amount"),
        coalesce_zero(cast_to_total_type(col("paid") - col("first_amount"))).alias(
            "excess_amount"
        ),
    )


def stay_length_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return stays with an inverted or empty range, or whose charged and calendar nights differ."""
    stay = Stay.of()
    finding = (
        when(stay.checkout < stay.checkin, "inverted")
        .when(stay.checkout == stay.checkin, "empty")
        .when(col("number_of_stay") != stay.nights, "nights_differ")
    )
    return (
        open_tables(spark, source)["reservations"]
        .select(
            "reservation_id",
            finding.alias("finding"),
            "number_of_stay",
            stay.nights.alias("calendar_nights"),
        )
        .dropna(subset=["finding"])
    )


def spelling_groups(spark: SparkSession, source: Source) -> DataFrame:
    """List each spelling of an origin or location, with the collation group used in reports."""
    db = open_tables(spark, source)
    group_window = collation_window("spelling")

    def count_spellings(table: str, column: str) -> DataFrame:
        return (
            db[table]
            .groupBy(col(column).alias("spelling"))
            .count()
            .select(
                lit(column).alias("column_name"),
                "spelling",
                col("count").alias("row_count"),
                F.min("spelling").over(group_window).alias("group_label"),
                F.sum("count").over(group_window).alias("group_rows"),
            )
        )

    origins = count_spellings("customers", "origin")
    return origins.unionByName(count_spellings("reservations", "reservation_location"))


def feed_health_by_day(spark: SparkSession, source: Source) -> DataFrame:
    """Report daily volume, duplicate deliveries and statement sizes for the three insert feeds."""
    db = open_tables(spark, source)
    received_day = col("received_at").cast("date").alias("received_day")
    deliveries = union_all(
        db[feed].select(
            lit(feed).alias("table_name"), received_day, "statement_id", "seq"
        )
        for feed in ("customer_requests", "reservation_requests", "payment_requests")
    )
    return (
        deliveries.groupBy("table_name", "received_day", "statement_id")
        .agg(count("*").alias("delivered"), count_distinct("seq").alias("requests"))
        .groupBy("table_name", "received_day")
        .agg(
            F.sum("delivered").alias("delivered_rows"),
            F.sum("requests").alias("distinct_rows"),
            (F.sum("delivered") - F.sum("requests")).alias("repeated_rows"),
            count("*").alias("statement_count"),
            F.max("requests").alias("largest_statement"),
        )
    )
