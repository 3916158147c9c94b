"""Room occupancy over time, vacancy gaps and peak demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    greatest,
    lit,
    min_by,
    sequence,
    stack,
    struct,
)

from innledger.functions.dates import day_bucket, epoch_day
from innledger.functions.money import coalesce_zero
from innledger.functions.stays import Stay
from innledger.operators.intervals import find_gaps, with_chain_start
from innledger.operators.scans import with_exclusive_running_aggregate
from innledger.operators.spelling import canonicalize_spellings
from innledger.sources.tables import Source, open_tables
from innledger.sources.workspace import materialize

# Days per occupancy bucket. Each bucket is a bigint bitmask with one bit per night.
_BLOCK_DAYS = 64


def _get_valid_intervals(stays: DataFrame) -> DataFrame:
    stay = Stay.of()
    return stays.filter(stay.is_proper).withColumns(
        {"lo": stay.checkin, "hi": stay.checkout}
    )


def room_vacancy_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find every interval in which a room is vacant between two stays."""
    stays = _get_valid_intervals(open_tables(spark, source)["reservations"])
    gaps = find_gaps(stays, ["room_id"], day_bucket(col("lo")))
    return gaps.withColumn("free_nights", datediff("gap_end", "gap_start"))


def contested_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Find periods in which requests for the same room overlap, directly or transitively."""
    requests = (
        _get_valid_intervals(open_tables(spark, source)["reservation_requests"])
        .select("seq", "room_id", "customer_id", "lo", "hi")
        .dropna(subset=["room_id"])
    )
    bucket = day_bucket(col("lo"))
    return (
        with_chain_start(
            requests, ["room_id"], bucket, "period_start", touching_links=False
        )
        .distinct()
        .groupBy("room_id", "period_start")
        .agg(
            F.max("hi").alias("period_end"),
            count("*").alias("request_count"),
            count_distinct("customer_id").alias("customer_count"),
            F.min("seq").alias("first_seq"),
        )
        .filter(col("request_count") > 1)
    )


def daily_occupancy(spark: SparkSession, source: Source) -> DataFrame:
    """Count occupied rooms per night and room type, including nights with zero occupancy.

    Each stay is encoded as a bitmask of its nights, and the masks are OR-ed per room and date
    bucket. This counts a double-booked room once and shuffles one row per bucket, not per night.
    """
    db = open_tables(spark, source)
    stay = Stay.of()
    first_night = stay.checkin
    last_night = date_sub(stay.checkout, 1)
    buckets = sequence(
        day_bucket(first_night, _BLOCK_DAYS), day_bucket(last_night, _BLOCK_DAYS)
    )
    bucket_start = (col("block") * _BLOCK_DAYS).cast("int")
    nights_before = greatest(epoch_day(first_night) - bucket_start, lit(0))
    nights_after = greatest(
        bucket_start + _BLOCK_DAYS - 1 - epoch_day(last_night), lit(0)
    )
    full_mask = lit(-1).cast("long")
    stay_mask = call_function("shiftleft", full_mask, nights_before).bitwiseAND(
        call_function("shiftrightunsigned", full_mask, nights_after)
    )
    occupied_counts = materialize(
        db["reservations"]
        .filter(stay.nights > 0)
        .withColumn("block", explode(buckets))
        .groupBy("room_id", "block")
        .agg(bit_or(stay_mask).alias("nights"))
        .join(db["rooms"], "room_id")
        .withColumn("bit", explode(sequence(lit(0), lit(_BLOCK_DAYS - 1))))
        .filter(bit_get("nights", "bit") == 1)
        .groupBy(
            date_from_unix_date(bucket_start + col("bit")).alias("night"), "room_type"
        )
        .count()
    )
    all_dates = occupied_counts.agg(sequence(F.min("night"), F.max("night"))).scalar()
    date_spine = (
        db["rooms"]
        .groupBy("room_type")
        .agg(count("*").alias("total_rooms"))
        .withColumn("nights", all_dates)
        .select(explode("nights").alias("night"), "room_type", "total_rooms")
    )
    return date_spine.join(occupied_counts, ["night", "room_type"], "left").select(
        *date_spine.columns,
        coalesce_zero("count").alias("occupied_rooms"),
        (coalesce_zero("count") / col("total_rooms")).alias("occupancy_rate"),
    )


def peak_concurrent_stays(spark: SparkSession, source: Source) -> DataFrame:
    """Return each location's peak number of concurrent stays and when it was first reached."""
    location, stay = "reservation_location", Stay.of()
    events = stack(lit(2), stay.checkin, lit(1), stay.checkout, lit(-1))
    sum_exprs = [F.sum(name).alias(name) for name in ("change", "arrivals")]
    deltas_by_spelling = materialize(
        open_tables(spark, source)["reservations"]
        .filter(stay.is_proper)
        .select(location, events.alias("instant", "change"))
        .withColumn("arrivals", greatest("change", lit(0)))
        .groupBy(location, "instant")
        .agg(*sum_exprs)
    )
    # Net the changes per timestamp first so back-to-back stays are not counted as concurrent.
    deltas = (
        canonicalize_spellings(deltas_by_spelling, location)
        .groupBy(location, "instant")
        .agg(*sum_exprs)
    )
    bucket = day_bucket(col("instant"))
    running_totals = with_exclusive_running_aggregate(
        deltas, [location], "instant", F.sum, "change", "before", bucket
    )
    concurrent_stays = coalesce_zero("before") + col("change")
    return running_totals.groupBy(location).agg(
        F.sum("arrivals").alias("stay_count"),
        F.max(concurrent_stays).alias("peak_stays"),
        min_by("instant", struct(-concurrent_stays, "instant")).alias("peak_at"),
    )
