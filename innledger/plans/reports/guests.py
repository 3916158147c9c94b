"""Customer reports: booking activity, spend, lead times and retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, count_distinct, datediff, desc, when

from innledger.functions.dates import (
    TimestampLike,
    in_period,
    month_index,
    month_start,
    whole_months,
)
from innledger.functions.money import mean_rating, coalesce_zero, total
from innledger.operators.numbering import top_n_per_group
from innledger.operators.skew import join_aggregate, repeat_rows
from innledger.operators.spelling import collation_window
from innledger.plans.reports.totals import aggregate_payments, aggregate_ratings
from innledger.sources.tables import Source, open_tables


def spend_sort_order() -> list[Column]:
    """Return sort keys for ``total_amount`` descending, breaking ties by lowest customer id."""
    return [desc("total_amount"), asc("customer_id")]


def customers_in_period(
    spark: SparkSession,
    source: Source,
    start: TimestampLike = "2023-01-01",
    end: TimestampLike = "2025-01-01",
) -> DataFrame:
    """Return the booker's name for each reservation made from ``start`` to ``end``, inclusive."""
    db = open_tables(spark, source)
    reservations = db["reservations"].filter(
        in_period(col("reservation_date"), start, end)
    )
    bookers = (
        reservations.groupBy("customer_id").count().join(db["customers"], "customer_id")
    )
    return repeat_rows(bookers.select("first_name", "last_name", "count"), "count")


def top_customers(spark: SparkSession, source: Source, n: int = 3) -> DataFrame:
    """Return the top ``n`` customers by spend. Customers with the same name are not merged."""
    db = open_tables(spark, source)
    return (
        aggregate_payments(db["payments"], "customer_id")
        .join(db["customers"], "customer_id")
        .orderBy(*spend_sort_order())
        .limit(n)
        .select(
            "first_name", "last_name", col("total_amount").alias("total_payment_amount")
        )
    )


def top_customers_by_origin(
    spark: SparkSession, source: Source, n: int = 3
) -> DataFrame:
    """Return the top ``n`` customers by spend for each country of origin.

    The first pass takes the top ``n`` per exact spelling. These candidates include the top ``n``
    of each group of spelling variants, and every spelling that could be its canonical label.
    """
    db = open_tables(spark, source)
    payers = aggregate_payments(db["payments"], "customer_id").join(
        db["customers"], "customer_id"
    )
    candidates = top_n_per_group(
        payers, ["origin"], spend_sort_order(), n, "spend_rank"
    )
    canonicalized = candidates.withColumn(
        "origin", F.min("origin").over(collation_window("origin"))
    )
    return top_n_per_group(
        canonicalized, ["origin"], spend_sort_order(), n, "spend_rank"
    ).select(
        "origin", "spend_rank", "customer_id", "first_name", "last_name", "total_amount"
    )


def customer_lifetime(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize bookings, payments and reviews per customer, including those with no activity."""
    db = open_tables(spark, source)
    booking_stats = (
        db["reservations"]
        .groupBy("customer_id")
        .agg(
            count("*").alias("reservation_count"),
            F.sum("number_of_stay").alias("nights"),
            whole_months(F.min("reservation_date"), F.max("reservation_date")).alias(
                "tenure_months"
            ),
        )
    )
    return (
        db["customers"]
        .join(booking_stats, "customer_id", "left")
        .join(aggregate_payments(db["payments"], "customer_id"), "customer_id", "left")
        .join(aggregate_ratings(db["reviews"], "customer_id"), "customer_id", "left")
        .select(
            "customer_id",
            coalesce_zero("reservation_count").alias("reservation_count"),
            coalesce_zero("nights").alias("nights"),
            "tenure_months",
            coalesce_zero("payment_count").alias("payment_count"),
            coalesce_zero("total_amount").alias("paid_amount"),
            coalesce_zero("rating_count").alias("rating_count"),
            mean_rating(col("rating_points"), col("rating_count")).alias(
                "average_rating"
            ),
        )
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first booking."""
    db = open_tables(spark, source)
    month_offset = month_index(col("month")) - month_index(col("cohort_month"))
    # Every member is active in the cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        db["reservations"]
        .groupBy("customer_id", month_start(col("reservation_date")).alias("month"))
        .count()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .join(db["customers"].select("customer_id"), "customer_id")
        .groupBy("cohort_month", month_offset.alias("month_offset"))
        .agg(
            count("*").alias("active_customers"),
            F.sum("count").alias("reservation_count"),
        )
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month",
            "month_offset",
            "cohort_size",
            "active_customers",
            "reservation_count",
            (col("active_customers") / col("cohort_size")).alias("retention"),
        )
    )


def booking_lead_times(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize booking lead time in days, by arrival month and room type.

    Percentiles are exact and are computed from a histogram with one row per distinct lead time.
    """
    db = open_tables(spark, source)
    group_window = Window.partitionBy("arrival_month", "room_type")
    histogram = (
        db["reservations"]
        .join(db["rooms"], "room_id")
        .groupBy(
            month_start(col("checkin_date")).alias("arrival_month"),
            "room_type",
            datediff("checkin_date", "reservation_date").alias("lead"),
        )
        .count()
        .withColumn("up_to_lead", F.sum("count").over(group_window.orderBy("lead")))
        .withColumn("in_group", F.sum("count").over(group_window))
    )

    def percentile(percent: int) -> Column:
        meets_threshold = col("up_to_lead") * 100 >= col("in_group") * percent
        return F.min(when(meets_threshold, col("lead")))

    return histogram.groupBy("arrival_month", "room_type").agg(
        F.sum("count").alias("reservation_count"),
        (F.sum(col("lead") * col("count")) / F.sum("count")).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )


def non_booker_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize payments and reviews made by customers other than the reservation's booker."""
    db = open_tables(spark, source)
    other_id = col("customer_id").alias("other_id")
    activity = (
        db["payments"]
        .select("reservation_id", other_id, "amount")
        .unionByName(
            db["reviews"].select("reservation_id", other_id, "review_id").distinct(),
            allowMissingColumns=True,
        )
    )
    bookers = db["reservations"].select(
        "reservation_id", col("customer_id").alias("booker_id")
    )
    return (
        join_aggregate(activity, bookers, ["reservation_id"])
        .filter(col("other_id") != col("booker_id"))
        .groupBy("booker_id", "other_id")
        .agg(
            count("amount").alias("payment_count"),
            count("review_id").alias("review_count"),
            coalesce_zero(total("amount")).alias("paid_amount"),
            count_distinct("reservation_id").alias("reservation_count"),
        )
    )
