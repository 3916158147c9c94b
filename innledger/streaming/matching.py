"""Reconciliation of a stream of reservations with a stream of payments."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit
from pyspark.sql.streaming import StreamingQuery

from innledger.operators.narrowing import prefilter_by_key
from innledger.schema import PAYMENTS, RESERVATIONS, Table
from innledger.sources.journal import Journal, KeyedTable
from innledger.sources.tables import Source, Tables, open_tables, union_all
from innledger.sources.workspace import materialize
from innledger.streaming.replay import DEFAULT_DELIVERY_COUNT, replay
from innledger.streaming.runner import start_journaled_stream

_JOIN_KEYS = ["reservation_id", "event_time"]


def unmatched_table(journal: Journal) -> KeyedTable:
    """Return the table maintained by :func:`start_payment_matching`."""
    columns = (
        "table_name string, row_key bigint, reservation_id bigint, customer_id bigint, "
        "event_time timestamp_ntz"
    )
    return KeyedTable(
        journal, "unmatched", columns, ["reservation_id", "table_name", "row_key"]
    )


def _to_events(df: DataFrame, table: Table, event_time_col: str) -> DataFrame:
    return df.select(
        lit(table.name).alias("table_name"),
        col(table.key).alias("row_key"),
        "reservation_id",
        "customer_id",
        col(event_time_col).alias("event_time"),
    )


def start_payment_matching(
    reservations: DataFrame, payments: DataFrame, journal: Journal, **trigger
) -> StreamingQuery:
    """Maintain :func:`unmatched_table`, matching rows on reservation id and event time.

    A stream-stream outer join would emit an unmatched row only after the watermark passes. Here
    it is recorded immediately and deleted when its match arrives, however late.
    """
    table = unmatched_table(journal)
    match_columns = ["table_name", *_JOIN_KEYS]
    is_payment = col("table_name") == PAYMENTS.name

    def reconcile(events: DataFrame) -> Tables:
        pending = materialize(table.read(events.select("reservation_id")))
        bookings = events.filter(~is_payment).select(match_columns)
        # A reservation can match more payments later, but a payment matches only one reservation.
        seen_reservations = journal.read("seen_reservations", bookings.schema)
        candidates = [
            events,
            pending,
            prefilter_by_key(seen_reservations, events, "reservation_id"),
        ]
        matches = materialize(
            union_all(df.select(match_columns) for df in candidates)
            .groupBy(_JOIN_KEYS)
            .agg((bool_or(is_payment) & bool_or(~is_payment)).alias("has_both"))
            .filter("has_both")
        )
        unmatched = events.join(matches, _JOIN_KEYS, "left_anti")
        newly_matched = pending.join(matches, _JOIN_KEYS, "left_semi")
        return {
            "seen_reservations": bookings,
            **table.changed(unmatched, newly_matched),
        }

    events = _to_events(reservations, RESERVATIONS, "reservation_date").unionByName(
        _to_events(payments, PAYMENTS, "payment_date")
    )
    return start_journaled_stream(events, journal, reconcile, **trigger)


def stream_payment_matching(
    spark: SparkSession, source: Source, delivery_count: int = DEFAULT_DELIVERY_COUNT
) -> DataFrame:
    """Replay reservations and payments and return the unmatched rows from both sides."""
    journal = Journal(spark)
    start_query = partial(start_payment_matching, journal=journal)
    replay(
        spark,
        open_tables(spark, source),
        [RESERVATIONS, PAYMENTS],
        start_query,
        delivery_count,
    )
    return unmatched_table(journal).read()
