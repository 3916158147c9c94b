"""Reports that are updated incrementally as payments, reviews and booking requests arrive.

The static tables that a stream is joined to must not change while its job runs.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval, year
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from innledger.functions.dates import month_start
from innledger.functions.money import mean_rating, coalesce_zero, total
from innledger.operators.narrowing import get_new_records
from innledger.operators.numbering import top_n_per_group
from innledger.operators.spelling import get_canonical_spellings, canonicalize_spellings
from innledger.plans.ingest.ledger import Ledger
from innledger.plans.ingest.reviews import insert_reviews
from innledger.plans.reports.guests import spend_sort_order
from innledger.plans.reports.totals import (
    aggregate_payments,
    rating_rollup,
    aggregate_ratings,
)
from innledger.schema import PAYMENTS, RESERVATION_REQUESTS, REVIEWS
from innledger.sources.journal import Journal, KeyedTable
from innledger.sources.tables import Source, Tables, open_tables
from innledger.sources.workspace import materialize
from innledger.streaming.replay import DEFAULT_DELIVERY_COUNT, replay
from innledger.streaming.runner import start_journaled_stream

LATE_AFTER_HOURS = 24


def yearly_revenue(journal: Journal) -> DataFrame:
    """Read the current result of :func:`start_revenue_by_origin`."""
    columns = "origin string, payment_year int, payment_count bigint, total_amount decimal(22,2)"
    return journal.latest("yearly_revenue", StructType.fromDDL(columns))


def location_ratings(journal: Journal) -> DataFrame:
    """Read the current result of :func:`start_rating_by_location`."""
    columns = (
        "reservation_location string, rating_count bigint, rating_points bigint, "
        "average_rating decimal(14,4)"
    )
    return journal.latest("location_ratings", StructType.fromDDL(columns))


def leaderboard_table(journal: Journal) -> KeyedTable:
    """Return the table maintained by :func:`start_top_customers`."""
    columns = (
        "payment_month date, spend_rank int, customer_id bigint, "
        "first_name string, last_name string, total_amount decimal(22,2)"
    )
    return KeyedTable(journal, "leaderboard", columns, ["payment_month", "spend_rank"])


def demand_table(journal: Journal) -> KeyedTable:
    """Return the table maintained by :func:`start_daily_demand`."""
    columns = (
        "booking_day date, room_type string, "
        "request_count bigint, requested_nights bigint, late_count bigint"
    )
    return KeyedTable(journal, "daily_demand", columns, ["booking_day", "room_type"])


def start_revenue_by_origin(
    payments: DataFrame, db: Tables, journal: Journal, **trigger
) -> StreamingQuery:
    """Maintain :func:`yearly_revenue`: payment totals by the booker's home country and year."""
    spellings = get_canonical_spellings(db["customers"], "origin")
    aggregates = [
        F.sum("payment_count").alias("payment_count"),
        total("total_amount").alias("total_amount"),
    ]

    def update_revenue(batch_df: DataFrame) -> Tables:
        increments = (
            aggregate_payments(
                batch_df, "reservation_id", year("payment_date").alias("payment_year")
            )
            .join(db["reservations"], "reservation_id")
            .groupBy("customer_id", "payment_year")
            .agg(*aggregates)
            .join(db["customers"], "customer_id")
        )
        current = yearly_revenue(journal)
        combined = current.unionByName(
            canonicalize_spellings(increments, "origin", spellings).select(
                current.columns
            )
        )
        return {
            "yearly_revenue": combined.groupBy("origin", "payment_year").agg(
                *aggregates
            )
        }

    return start_journaled_stream(payments, journal, update_revenue, **trigger)


def start_top_customers(
    payments: DataFrame, db: Tables, journal: Journal, n: int = 3, **trigger
) -> StreamingQuery:
    """Maintain :func:`leaderboard_table`: each month's top ``n`` customers by spend.

    A refund can drop a top customer below any other, so every customer's monthly total is stored
    and the months affected by a batch are re-ranked.
    """
    leaderboard = leaderboard_table(journal)
    columns = "payment_month date, customer_id bigint, total_amount decimal(22,2)"
    spend_table = KeyedTable(
        journal, "monthly_spend", columns, ["payment_month", "customer_id"]
    )

    def update_leaderboard(new_totals: DataFrame) -> Tables:
        changed = new_totals.join(db["customers"], "customer_id", "left_semi")
        affected_months = new_totals.select("payment_month").distinct()
        unchanged = spend_table.read(affected_months).join(
            new_totals, spend_table.keys, "left_anti"
        )
        customer_totals = changed.unionByName(unchanged)
        top_customers = top_n_per_group(
            customer_totals, ["payment_month"], spend_sort_order(), n, "spend_rank"
        )
        enriched = top_customers.join(db["customers"], "customer_id")
        return {**spend_table.changed(changed), **leaderboard.changed(enriched)}

    month = month_start(col("payment_date")).alias("payment_month")
    totals = payments.groupBy(month, "customer_id").agg(
        total("amount").alias("total_amount")
    )
    return start_journaled_stream(
        totals, journal, update_leaderboard, "update", **trigger
    )


def start_rating_by_location(
    reviews: DataFrame, ledger: Ledger, **trigger
) -> StreamingQuery:
    """Store or quarantine each review, and maintain :func:`location_ratings`."""
    location_col = "reservation_location"
    spellings = get_canonical_spellings(ledger["reservations"], location_col)
    average = mean_rating(F.sum("rating_points"), F.sum("rating_count")).alias(
        "average_rating"
    )

    def update_ratings(batch_df: DataFrame) -> Tables:
        ingest_tables = ledger.decide(REVIEWS, insert_reviews, batch_df)
        ratings = aggregate_ratings(ingest_tables["reviews"], "reservation_id")
        increments = ratings.join(ledger["reservations"], "reservation_id")
        current = location_ratings(ledger.journal).drop("average_rating")
        combined = current.unionByName(
            canonicalize_spellings(increments, location_col, spellings).select(
                current.columns
            )
        )
        return {
            **ingest_tables,
            "location_ratings": combined.groupBy(location_col).agg(
                *rating_rollup(), average
            ),
        }

    return start_journaled_stream(reviews, ledger.journal, update_ratings, **trigger)


def start_daily_demand(
    requests: DataFrame, db: Tables, journal: Journal, **trigger
) -> StreamingQuery:
    """Maintain :func:`demand_table`, attributing each request to the day it was made."""
    table = demand_table(journal)
    event_time = col("reservation_date")
    is_late = col("received_at") > event_time + make_dt_interval(
        hours=lit(LATE_AFTER_HOURS)
    )
    measures = {
        "request_count": lit(1),
        "requested_nights": coalesce_zero("number_of_stay"),
        "late_count": is_late.cast("int"),
    }
    aggregates = [F.sum(name).alias(name) for name in measures]

    def update_demand(batch_df: DataFrame) -> Tables:
        counted_requests = journal.read(
            "counted_requests", batch_df.select("seq").schema
        )
        new_requests = materialize(get_new_records(batch_df, counted_requests, "seq"))
        increments = new_requests.withColumns(
            {"booking_day": event_time.cast("date"), **measures}
        )
        daily_totals = table.accumulated(
            increments.join(db["rooms"], "room_id"), *aggregates
        )
        return {
            "counted_requests": new_requests.select("seq"),
            **table.changed(daily_totals),
        }

    events = requests.select(
        "seq", "room_id", event_time, "received_at", "number_of_stay"
    )
    return start_journaled_stream(
        events.filter(event_time.isNotNull()), journal, update_demand, **trigger
    )


def stream_revenue_by_origin(
    spark: SparkSession, source: Source, delivery_count: int = DEFAULT_DELIVERY_COUNT
) -> DataFrame:
    """Replay payments and return yearly revenue by the booker's home country."""
    db = open_tables(spark, source)
    journal = Journal(spark)
    start_query = partial(start_revenue_by_origin, db=db, journal=journal)
    replay(spark, db, [PAYMENTS], start_query, delivery_count)
    return yearly_revenue(journal)


def stream_top_customers(
    spark: SparkSession, source: Source, delivery_count: int = DEFAULT_DELIVERY_COUNT
) -> DataFrame:
    """Replay payments and return each month's top three customers by spend."""
    db = open_tables(spark, source)
    journal = Journal(spark)
    start_query = partial(start_top_customers, db=db, journal=journal)
    replay(spark, db, [PAYMENTS], start_query, delivery_count)
    return leaderboard_table(journal).read()


def stream_rating_by_location(
    spark: SparkSession, source: Source, delivery_count: int = DEFAULT_DELIVERY_COUNT
) -> DataFrame:
    """Replay reviews and return each location's average rating over its valid reviews."""
    ledger = Ledger(spark, source)
    start_query = partial(start_rating_by_location, ledger=ledger)
    replay(spark, ledger.source, [REVIEWS], start_query, delivery_count)
    ratings = location_ratings(ledger.journal)
    return ratings.drop("rating_points").withColumnRenamed(
        "rating_count", "review_count"
    )


def stream_daily_demand(
    spark: SparkSession, source: Source, delivery_count: int = DEFAULT_DELIVERY_COUNT
) -> DataFrame:
    """Replay booking requests and return demand per day and room type, including late data."""
    db = open_tables(spark, source)
    journal = Journal(spark)
    start_query = partial(start_daily_demand, db=db, journal=journal)
    replay(spark, db, [RESERVATION_REQUESTS], start_query, delivery_count)
    return demand_table(journal).read()
