"""Average review ratings. Ratings are not filtered by value range or reviewer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from innledger.functions.money import mean_rating
from innledger.operators.spelling import aggregate_spelling_variants
from innledger.plans.reports.totals import rating_rollup, aggregate_ratings
from innledger.sources.tables import Source, open_tables


def rating_by_location(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average rating per location, highest first. Unrated locations are excluded."""
    db = open_tables(spark, source)
    totals_by_spelling = (
        aggregate_ratings(db["reviews"], "reservation_id")
        .join(db["reservations"], "reservation_id")
        .groupBy(col("reservation_location").alias("Location"))
        .agg(*rating_rollup())
    )
    average_rating = mean_rating(F.sum("rating_points"), F.sum("rating_count")).alias(
        "Average_point"
    )
    return aggregate_spelling_variants(
        totals_by_spelling, "Location", average_rating
    ).orderBy(desc("Average_point"), "Location")


def rating_by_service_and_room_type(spark: SparkSession, source: Source) -> DataFrame:
    """Return the average rating per (service, room type) pair, with the overall average of each."""
    db = open_tables(spark, source)

    def average_rating_by(partition_key: str) -> Column:
        window = Window.partitionBy(partition_key)
        return mean_rating(
            F.sum("rating_points").over(window), F.sum("rating_count").over(window)
        )

    return (
        aggregate_ratings(db["reviews"], "reservation_id")
        .join(db["reservations"], "reservation_id")
        .join(db["rooms"], "room_id")
        .groupBy("service_id", "room_type")
        .agg(*rating_rollup())
        .join(db["services"], "service_id")
        .select(
            "service_id",
            "room_type",
            "service_name",
            col("rating_count").alias("review_count"),
            mean_rating(col("rating_points"), col("rating_count")).alias(
                "average_rating"
            ),
            average_rating_by("service_id").alias("service_average"),
            average_rating_by("room_type").alias("room_type_average"),
        )
    )
