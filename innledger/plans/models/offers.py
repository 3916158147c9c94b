"""Recommend services to each guest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    col,
    collect_list,
    concat,
    count,
    explode,
    posexplode,
    sort_array,
    struct,
)

from innledger.functions.dates import TimestampLike, timestamp_literal
from innledger.functions.money import coalesce_zero
from innledger.sources.tables import Source, open_tables
from innledger.sources.workspace import materialize


def _rank_services(guest_count: Column) -> Column:
    """Aggregate service ids into an array sorted by descending ``guest_count``."""
    entries = collect_list(struct((-guest_count).alias("fewest"), "service_id"))
    return sort_array(entries).getField("service_id")


def recommend_services(
    spark: SparkSession,
    source: Source,
    train_before: TimestampLike = "2025-01-01",
    n: int = 3,
) -> DataFrame:
    """Recommend the top ``n`` services each guest has not booked, by popularity in their cohort.

    Guests are grouped into cohorts by most-booked service, which avoids pairwise comparisons.
    Overall popularity is the fallback when a cohort has too few candidates. Array sizes are
    bounded: each holds distinct services, and the one-byte service code allows only 256.
    """
    db = open_tables(spark, source)
    services = db["services"].select("service_id")
    guest_profiles = materialize(
        db["reservations"]
        .filter(col("reservation_date") < timestamp_literal(train_before))
        .join(services, "service_id")
        .groupBy("customer_id", "service_id")
        .agg(
            struct(count("*"), F.max("reservation_date"), "service_id").alias("liking")
        )
        .groupBy("customer_id")
        .agg(collect_list("liking").alias("likings"))
        .join(db["customers"], "customer_id", "left_semi")
        .select(
            "customer_id",
            array_max("likings").getField("service_id").alias("favourite"),
            col("likings.service_id").alias("tried"),
        )
    )
    cohort_usage = guest_profiles.select(
        "favourite", explode("tried").alias("service_id")
    )
    cohort_usage = cohort_usage.groupBy("favourite", "service_id").count()
    cohort_rankings = cohort_usage.groupBy("favourite").agg(
        _rank_services(col("count")).alias("by_taste")
    )
    popularity = (
        services.join(cohort_usage, "service_id", "left")
        .groupBy("service_id")
        .agg(coalesce_zero(F.sum("count")).alias("guests"))
    )
    overall_ranking = popularity.agg(_rank_services(col("guests"))).scalar()
    offers = F.slice(array_except(concat("by_taste", overall_ranking), "tried"), 1, n)
    return (
        guest_profiles.join(cohort_rankings, "favourite")
        .select("customer_id", offers.alias("offers"))
        .select("customer_id", posexplode("offers").alias("place", "service_id"))
        .select("customer_id", (col("place") + 1).alias("offer_rank"), "service_id")
    )
