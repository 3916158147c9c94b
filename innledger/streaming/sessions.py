"""Sessionize booking attempts to measure how often guests retry."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    make_dt_interval,
    sequence,
)
from pyspark.sql.streaming import StreamingQuery

from innledger.functions.dates import MICROS_PER_SECOND, day_bucket, epoch_micros
from innledger.operators.intervals import with_chain_start
from innledger.operators.narrowing import prefilter_by_key, get_new_records
from innledger.schema import RESERVATION_REQUESTS
from innledger.sources.journal import Journal, KeyedTable
from innledger.sources.tables import Source, Tables, open_tables
from innledger.sources.workspace import materialize
from innledger.streaming.replay import DEFAULT_DELIVERY_COUNT, replay
from innledger.streaming.runner import start_journaled_stream

_CUSTOMER_BLOCK_KEYS = ["customer_id", "block"]


def session_table(journal: Journal) -> KeyedTable:
    """Return the table maintained by :func:`start_booking_sessions`."""
    schema = (
        "customer_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
        "request_count bigint, room_count bigint"
    )
    return KeyedTable(
        journal, "booking_sessions", schema, ["customer_id", "session_start"]
    )


def sessionize(attempts: DataFrame, max_gap: Column) -> DataFrame:
    """Group attempts into sessions. Only a gap longer than ``max_gap`` starts a new session."""
    event_time = col("reservation_date")
    intervals = attempts.withColumns({"lo": event_time, "hi": event_time + max_gap})
    bucket = day_bucket(col("lo"))
    sessionized = with_chain_start(
        intervals, ["customer_id"], bucket, "session_start", touching_links=True
    )
    return sessionized.groupBy("customer_id", "session_start").agg(
        F.max(event_time).alias("session_end"),
        count("*").alias("request_count"),
        count_distinct("room_id").alias("room_count"),
    )


def start_booking_sessions(
    requests: DataFrame, journal: Journal, pause_minutes: int = 30, **trigger
) -> StreamingQuery:
    """Start a stream that incrementally updates :func:`session_table`, including open sessions.

    A late-arriving attempt can extend a session or merge two sessions. Each micro-batch therefore
    recomputes the sessions in the time buckets its attempts can affect and deletes any that are
    superseded. Spark's ``session_window`` is not used because it either requires a watermark or
    rewrites every session, and it would process all of a customer's rows in a single task.
    """
    table = session_table(journal)
    max_gap = make_dt_interval(mins=lit(pause_minutes))
    event_time, start, end = map(
        col, ("reservation_date", "session_start", "session_end")
    )

    def time_bucket(timestamp: Column) -> Column:
        return floor(
            epoch_micros(timestamp)
            / (2 * max(pause_minutes, 1) * 60 * MICROS_PER_SECOND)
        )

    def explode_buckets(
        df: DataFrame, range_start: Column, range_end: Column
    ) -> DataFrame:
        return df.withColumn(
            "block", explode(sequence(time_bucket(range_start), time_bucket(range_end)))
        )

    def merge_batch(batch: DataFrame) -> Tables:
        stored_attempts = journal.read("attempts", batch.schema)
        new_attempts = materialize(get_new_records(batch, stored_attempts, "seq"))
        affected_buckets = explode_buckets(
            new_attempts, event_time - max_gap, event_time + max_gap
        )
        candidates = explode_buckets(
            table.read(new_attempts.select("customer_id")), start, end
        )
        affected_sessions = materialize(
            candidates.join(affected_buckets, _CUSTOMER_BLOCK_KEYS, "left_semi")
            .drop("block")
            .distinct()
        )
        prior_attempts = (
            prefilter_by_key(stored_attempts, affected_sessions, "customer_id")
            .withColumn("block", time_bucket(event_time))
            .join(explode_buckets(affected_sessions, start, end), _CUSTOMER_BLOCK_KEYS)
            .filter(event_time.between(start, end))
            .select(new_attempts.columns)
        )
        sessions = materialize(
            sessionize(materialize(new_attempts.unionByName(prior_attempts)), max_gap)
        )
        superseded = affected_sessions.join(sessions, table.keys, "left_anti")
        return {"attempts": new_attempts, **table.changed(sessions, superseded)}

    attempts = requests.select("seq", "customer_id", "reservation_date", "room_id")
    valid_attempts = attempts.dropna(subset=["customer_id", "reservation_date"])
    return start_journaled_stream(valid_attempts, journal, merge_batch, **trigger)


def stream_booking_sessions(
    spark: SparkSession, source: Source, deliveries: int = DEFAULT_DELIVERY_COUNT
) -> DataFrame:
    """Return each customer's booking sessions, built from requests streamed in any order."""
    journal = Journal(spark)
    start_query = partial(start_booking_sessions, journal=journal)
    replay(
        spark,
        open_tables(spark, source),
        [RESERVATION_REQUESTS],
        start_query,
        deliveries,
    )
    return session_table(journal).read()
