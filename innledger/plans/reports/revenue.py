"""Revenue by period, origin, location, age, payment type and room type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
    year,
)

from innledger.functions.dates import (
    TimestampLike,
    age_on,
    in_period,
    month_index,
    month_start,
    whole_months,
    whole_years,
)
from innledger.functions.money import (
    cast_to_total_type,
    money_per,
    coalesce_zero,
    total,
)
from innledger.functions.stays import Stay
from innledger.operators.pricing import with_prices
from innledger.operators.spelling import aggregate_spelling_variants
from innledger.plans.reports.totals import payment_rollup, aggregate_payments
from innledger.sources.tables import Source, open_tables

# Default sales period. The upper bound is 00:00 on the end date, not the end of that day.
SALES_START = "2023-01-01"
SALES_END = "2025-10-31"
SALES_LABEL = "01/2023 - 10/2025"


def _sales_averages() -> tuple[Column, Column, Column]:
    """Return years covered, revenue per year and revenue per month for a row of payment totals.

    Partial years count but partial months do not, so spans under a month have no monthly average.
    """
    first = col("first_payment")
    last = col("last_payment")
    revenue = col("total_amount")
    years = whole_years(first, last) + 1
    return (
        years,
        money_per(revenue, years),
        money_per(revenue, whole_months(first, last)),
    )


def sales_summary(
    spark: SparkSession,
    source: Source,
    start: TimestampLike = SALES_START,
    end: TimestampLike = SALES_END,
    label: str = SALES_LABEL,
) -> DataFrame:
    """Summarize a period in one row: payment count, years covered, and revenue per year and month."""
    payments = open_tables(spark, source)["payments"]
    years, yearly_average, monthly_average = _sales_averages()
    return aggregate_payments(
        payments.filter(in_period(col("payment_date"), start, end))
    ).select(
        lit(label).alias("PeriodOfSales"),
        col("payment_count").alias("TotalSales"),
        years.alias("Years"),
        yearly_average.alias("YearlyAverage"),
        monthly_average.alias("MonthlyAverage"),
    )


def sales_summary_by_location(
    spark: SparkSession,
    source: Source,
    start: TimestampLike = SALES_START,
    end: TimestampLike = SALES_END,
) -> DataFrame:
    """Summarize sales per location, averaging from its first to its last payment in the period."""
    db = open_tables(spark, source)
    payments = db["payments"].filter(in_period(col("payment_date"), start, end))
    totals_by_spelling = (
        aggregate_payments(payments, "reservation_id")
        .join(db["reservations"], "reservation_id")
        .groupBy("reservation_location")
        .agg(*payment_rollup())
    )
    years, yearly_average, monthly_average = _sales_averages()
    return aggregate_spelling_variants(
        totals_by_spelling, "reservation_location", *payment_rollup()
    ).select(
        "reservation_location",
        "payment_count",
        "total_amount",
        years.alias("year_count"),
        yearly_average.alias("yearly_average"),
        monthly_average.alias("monthly_average"),
    )


def revenue_by_origin(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate payments by the booker's (not the payer's) country of origin, highest total first."""
    db = open_tables(spark, source)
    totals_by_spelling = (
        aggregate_payments(db["payments"], "reservation_id")
        .join(db["reservations"], "reservation_id")
        .groupBy("customer_id")
        .agg(*payment_rollup())
        .join(db["customers"], "customer_id")
        .groupBy("origin")
        .agg(*payment_rollup())
    )
    return (
        aggregate_spelling_variants(totals_by_spelling, "origin", *payment_rollup())
        .select(
            "origin",
            col("payment_count").alias("TotalTransactions"),
            col("total_amount").alias("TotalAmount"),
        )
        .orderBy(desc("TotalAmount"), "origin")
    )


def revenue_by_age_band(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate payments by the booker's 10-year age band at booking. Negative ages map to -1."""
    db = open_tables(spark, source)
    age = age_on(col("date_of_birth"), col("booked_on"))
    age_band = when(age < 0, -1).otherwise(age - age % 10)
    return (
        aggregate_payments(db["payments"], "reservation_id")
        .join(db["reservations"], "reservation_id")
        .groupBy("customer_id", col("reservation_date").cast("date").alias("booked_on"))
        .agg(*payment_rollup())
        .join(db["customers"], "customer_id")
        .groupBy(age_band.alias("age_band"))
        .agg(
            count_distinct("customer_id").alias("booker_count"),
            F.sum("payment_count").alias("payment_count"),
            total("total_amount").alias("total_amount"),
        )
    )


def monthly_sales_by_payment_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue per payment type, with year-to-date and same-month-last-year totals."""
    db = open_tables(spark, source)
    month = col("payment_month")
    ytd_window = Window.partitionBy("paymenttype_id", year(month)).orderBy(month)
    month_window = Window.partitionBy("paymenttype_id").orderBy(month_index(month))
    prior_year_window = month_window.rangeBetween(-12, -12)
    monthly_totals = aggregate_payments(
        db["payments"],
        month_start(col("payment_date")).alias("payment_month"),
        "paymenttype_id",
    )
    return (
        monthly_totals.withColumn(
            "previous_year_amount", F.max("total_amount").over(prior_year_window)
        )
        .withColumn(
            "year_to_date", cast_to_total_type(F.sum("total_amount").over(ytd_window))
        )
        .join(db["payment_type"], "paymenttype_id", "left")
        .select(
            "payment_month",
            "paymenttype_id",
            "paymenttype_name",
            "payment_count",
            "total_amount",
            "year_to_date",
            "previous_year_amount",
        )
    )


def booked_value_by_component(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the yearly booked value of each room, service and item at current prices."""
    db = open_tables(spark, source)
    id_columns = {
        "room": "room_id",
        "service": "service_id",
        "item": "reservation_item_id",
    }
    components = [
        struct(
            lit(component).alias("component"),
            col(id_column).alias("component_id"),
            col(f"{component}_price").alias("price"),
        )
        for component, id_column in id_columns.items()
    ]
    return (
        with_prices(db["reservations"], db, "inner")
        .select(
            year("reservation_date").alias("booking_year"),
            "number_of_stay",
            inline(array(*components)),
        )
        .groupBy("booking_year", "component", "component_id", "price")
        .agg(
            count("*").alias("reservation_count"),
            F.sum("number_of_stay").alias("nights"),
        )
        .withColumn("booked_value", cast_to_total_type(col("nights") * col("price")))
        .drop("price")
    )


def room_type_yield(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly revenue per sold night (ADR) and per available night (RevPAR) by room type.

    A reservation's payments are prorated evenly across its calendar nights. Stays are exploded
    by month rather than by night, so most stays remain a single row.
    """
    db = open_tables(spark, source)
    stay = Stay.of()
    arrival = stay.checkin.cast("date")
    departure = stay.checkout.cast("date")
    last_month_offset = month_index(date_sub(departure, 1)) - month_index(arrival)
    month = col("stay_month")
    next_month = add_months(month, 1)
    nights_in_month = datediff(least(departure, next_month), greatest(arrival, month))
    prorated_revenue = (
        coalesce_zero("total_amount").cast("double") * nights_in_month / stay.nights
    )
    monthly_sales = (
        db["reservations"]
        .filter(stay.nights > 0)
        .join(
            aggregate_payments(db["payments"], "reservation_id"),
            "reservation_id",
            "left",
        )
        .join(db["rooms"], "room_id")
        .withColumn("months_in", explode(sequence(lit(0), last_month_offset)))
        .withColumn("stay_month", add_months(month_start(arrival), "months_in"))
        .groupBy("stay_month", "room_type")
        .agg(
            F.sum(nights_in_month).alias("sold_nights"),
            F.sum(prorated_revenue).alias("revenue"),
        )
    )
    available_nights = col("count") * datediff(next_month, month)
    return monthly_sales.join(
        db["rooms"].groupBy("room_type").count(), "room_type"
    ).select(
        "stay_month",
        "room_type",
        "sold_nights",
        available_nights.alias("available_nights"),
        "revenue",
        (col("revenue") / col("sold_nights")).alias("revenue_per_sold_night"),
        (col("revenue") / available_nights).alias("revenue_per_available_night"),
    )
