"""Booking conflicts, room availability and alternative room assignment.

All locations share one pool of rooms, so these jobs ignore location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit

from innledger.functions.dates import TimestampLike, timestamp_literal, seconds_between
from innledger.functions.money import coalesce_zero
from innledger.functions.stays import Stay, with_tick_intervals
from innledger.operators.admission import find_rejected_requests
from innledger.operators.conflicts import (
    find_blocked_requests,
    find_blocking_pairs,
    find_conflicting_pairs,
    count_conflicts,
)
from innledger.operators.covering import count_covering
from innledger.operators.numbering import number_rows, number_rows_per_group
from innledger.operators.vacancies import assign_stays_to_rooms, find_vacancies
from innledger.schema import MONEY, ROOMS
from innledger.sources.tables import Source, Tables, open_tables
from innledger.sources.workspace import materialize

DEFAULT_CHECKIN = "2026-01-09 12:00:00"
DEFAULT_CHECKOUT = "2026-01-12 12:00:00"


def _get_requested_stays(db: Tables) -> DataFrame:
    return db["reservation_requests"].select("seq", "room_id", *Stay.of()).distinct()


def room_conflict_count(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and first id of the reservations that conflict with each booking request."""
    db = open_tables(spark, source)
    requests = _get_requested_stays(db)
    conflicts = count_conflicts(
        requests, db["reservations"], by="seq", label="reservation_id"
    )
    return requests.join(conflicts, "seq", "left").select(
        "seq",
        "room_id",
        coalesce_zero("conflict_count").alias("room_count"),
        col("first_conflict").alias("first_conflict_id"),
    )


def blocking_reservations(spark: SparkSession, source: Source) -> DataFrame:
    """List the existing reservations that block each booking request, with their customer ids."""
    db = open_tables(spark, source)
    reservations = db["reservations"].select(
        "room_id", "reservation_id", "customer_id", *Stay.of()
    )
    return find_blocking_pairs(_get_requested_stays(db), reservations).select(
        "new.seq", "held.*"
    )


def room_admission(spark: SparkSession, source: Source) -> DataFrame:
    """Accept or reject requests in ``seq`` order, assuming all rooms start empty.

    For each rejected request, ``blocked_by_seq`` identifies the accepted request that blocks it.
    """
    requests = materialize(_get_requested_stays(open_tables(spark, source)).dropna())
    rejections = find_rejected_requests(requests, "seq").withColumn(
        "accepted", lit(False)
    )
    decisions = materialize(
        requests.join(rejections, "seq", "left").fillna({"accepted": True})
    )
    # Every rejected request conflicts with an earlier accepted one, so its first conflict among
    # all accepted requests always precedes it.
    rejected_requests = decisions.filter(~col("accepted"))
    blockers = count_conflicts(
        rejected_requests, decisions.filter("accepted"), by="seq", label="seq"
    )
    return decisions.join(blockers, "seq", "left").select(
        "seq", "room_id", "accepted", col("first_conflict").alias("blocked_by_seq")
    )


def double_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of existing reservations where the earlier one would have blocked the later one."""
    reservations = open_tables(spark, source)["reservations"]
    later, earlier = Stay.of("new"), Stay.of("held")
    overlap_seconds = seconds_between(
        greatest(later.checkin, earlier.checkin),
        least(later.checkout, earlier.checkout),
    )
    return find_conflicting_pairs(reservations, "reservation_id").select(
        col("held.reservation_id").alias("earlier_id"),
        col("new.reservation_id").alias("later_id"),
        "new.room_id",
        greatest(overlap_seconds, lit(0)).alias("overlap_seconds"),
    )


def available_rooms(
    spark: SparkSession,
    source: Source,
    checkin: TimestampLike = DEFAULT_CHECKIN,
    checkout: TimestampLike = DEFAULT_CHECKOUT,
) -> DataFrame:
    """Return the rooms available for a stay, ranked by price within each room type."""
    db = open_tables(spark, source)
    requested_stay = Stay(timestamp_literal(checkin), timestamp_literal(checkout))
    booked_ids = (
        db["reservations"]
        .filter(requested_stay.conflicts_with(Stay.of()))
        .select("room_id")
        .distinct()
    )
    available = db["rooms"].join(booked_ids, "room_id", "left_anti")
    ranked = number_rows_per_group(
        available, ["room_type"], ["price_per_night", "room_id"], "price_rank"
    )
    return ranked.select(*ROOMS.columns, "price_rank")


def suggest_free_room(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest the cheapest available room of the same type, if any, for each blocked request.

    To avoid comparing every request with every room, each vacancy is labelled with its room's
    price rank. The offered room has the lowest rank among the vacancies that cover the stay.
    """
    db = open_tables(spark, source)
    ranked_rooms = number_rows(db["rooms"], ["price_per_night", "room_id"], "label")
    requests = _get_requested_stays(db).filter(Stay.of().is_proper)
    blocked_ids = find_blocked_requests(requests, db["reservations"], by="seq")
    blocked_requests = materialize(
        with_tick_intervals(
            requests.join(blocked_ids, "seq").join(db["rooms"], "room_id")
        ).select("seq", "room_id", "room_type", "price_per_night", "lo", "hi")
    )
    vacancies = find_vacancies(ranked_rooms, with_tick_intervals(db["reservations"]))
    room_lookup = ranked_rooms.select("label", "room_id", "price_per_night")
    offers = (
        count_covering(vacancies, blocked_requests, ["room_type"])
        .join(
            room_lookup.toDF("first_label", "offered_room_id", "offered_price"),
            "first_label",
        )
        .select("seq", "offered_room_id", "offered_price")
    )
    price_difference = (col("offered_price") - col("price_per_night")).cast(MONEY)
    return blocked_requests.join(offers, "seq", "left").select(
        "seq", "room_id", "offered_room_id", price_difference.alias("price_difference")
    )


def relocate_double_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Reassign double-booked reservations to available rooms of the same type, on the same dates.

    In id order, a reservation keeps its room unless it overlaps an earlier one that kept that room.
    ``new_room_id`` is null only if, after all reassignments, no room of that type is available for
    the stay.
    """
    db = open_tables(spark, source)
    stays = db["reservations"].filter(Stay.of().is_proper)
    rejected_ids = find_rejected_requests(stays, "reservation_id")
    displaced_stays = materialize(
        with_tick_intervals(
            stays.join(rejected_ids, "reservation_id").join(db["rooms"], "room_id")
        ).select("reservation_id", "room_id", "room_type", "lo", "hi")
    )
    unchanged_stays = with_tick_intervals(
        stays.join(displaced_stays, "reservation_id", "left_anti")
    )
    reassignments = assign_stays_to_rooms(
        displaced_stays, "reservation_id", db["rooms"], unchanged_stays
    )
    return displaced_stays.select("reservation_id", "room_id").join(
        reassignments.withColumnRenamed("room_id", "new_room_id"),
        "reservation_id",
        "left",
    )
