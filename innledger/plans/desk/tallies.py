"""Single-purpose aggregates: counts, sums and averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from innledger.functions.dates import whole_years
from innledger.functions.money import mean_rating, money_per, total
from innledger.plans.reports.totals import (
    aggregate_payments,
    rating_rollup,
    aggregate_ratings,
)
from innledger.sources.tables import Source, open_tables


def payment_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row with the count, total amount, and first and last date of all payments."""
    return aggregate_payments(open_tables(spark, source)["payments"])


def daily_takings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total payment amount per day."""
    payment_day = col("payment_date").cast("date").alias("payment_day")
    payments = open_tables(spark, source)["payments"]
    return payments.groupBy(payment_day).agg(total("amount").alias("total_amount"))


def payment_type_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank payment types by descending revenue, breaking ties by lowest id."""
    totals_by_type = aggregate_payments(
        open_tables(spark, source)["payments"], "paymenttype_id"
    )
    ranked = totals_by_type.orderBy(desc("total_amount"), "paymenttype_id")
    return ranked.select("paymenttype_id", "payment_count", "total_amount")


def customer_spend(spark: SparkSession, source: Source) -> DataFrame:
    """Return each payer's name and total spend. Customers who share a name are not merged."""
    db = open_tables(spark, source)
    customer_totals = aggregate_payments(db["payments"], "customer_id").join(
        db["customers"], "customer_id"
    )
    return customer_totals.select(
        "customer_id", "first_name", "last_name", "total_amount"
    )


def average_payments(spark: SparkSession, source: Source) -> DataFrame:
    """Return each payer's average payment, to the cent."""
    customer_totals = aggregate_payments(
        open_tables(spark, source)["payments"], "customer_id"
    )
    average_amount = money_per(col("total_amount"), col("payment_count"))
    return customer_totals.select("customer_id", average_amount.alias("average_amount"))


def loyalty_years(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of whole years between each payer's first and last payment."""
    customer_totals = aggregate_payments(
        open_tables(spark, source)["payments"], "customer_id"
    )
    years = whole_years(col("first_payment"), col("last_payment"))
    return customer_totals.select("customer_id", years.alias("loyalty_years"))


def room_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the reservation count and total charged nights for each room with a reservation."""
    return (
        open_tables(spark, source)["reservations"]
        .groupBy("room_id")
        .agg(
            count("*").alias("reservation_count"),
            F.sum("number_of_stay").alias("nights"),
        )
    )


def room_seasons(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first check-in and last check-out for each room with a reservation."""
    return (
        open_tables(spark, source)["reservations"]
        .groupBy("room_id")
        .agg(
            F.min("checkin_date").alias("first_checkin"),
            F.max("checkout_date").alias("last_checkout"),
        )
    )


def room_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average rating for each rated room."""
    db = open_tables(spark, source)
    average_rating = mean_rating(col("rating_points"), col("rating_count"))
    return (
        aggregate_ratings(db["reviews"], "reservation_id")
        .join(db["reservations"], "reservation_id")
        .groupBy("room_id")
        .agg(*rating_rollup())
        .select("room_id", "rating_count", average_rating.alias("average_rating"))
    )


def review_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count reviews and non-null ratings per reservation."""
    reviews = open_tables(spark, source)["reviews"].select(
        "review_id", "reservation_id", "rating"
    )
    return (
        reviews.dropna(subset=["reservation_id"])
        .distinct()
        .groupBy("reservation_id")
        .agg(count("*").alias("review_count"), count("rating").alias("rating_count"))
    )
