"""Ingest reservations: validate, reject double bookings in arrival order, assign ids, store and log.

Validation runs before conflict resolution, so an invalid request never blocks a valid one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from innledger.functions.dates import TimestampLike
from innledger.operators.admission import (
    find_rejected_requests,
    find_accepted_statements,
)
from innledger.operators.conflicts import find_blocked_requests, count_conflicts
from innledger.operators.narrowing import prefilter_parent_tables, prefilter_stays
from innledger.operators.numbering import number_rows
from innledger.operators.validation import (
    ValidationCheck,
    build_length_checks,
    look_up_parents,
    build_not_null_checks,
)
from innledger.plans.ingest.audit_log import log_rows
from innledger.plans.ingest.ledger import Ledger, OnError, largest_id
from innledger.plans.ingest.verdicts import (
    ABORTED,
    DOMAIN,
    UNAVAILABLE,
    abort_statements_except,
    abort_statements,
    set_abort_cause,
    is_accepted,
    apply_checks,
    split_by_status,
    summarize_statements,
    statements_table_name,
)
from innledger.schema import CUSTOMERS, LOG, RESERVATIONS, ROOMS, get_parent_tables
from innledger.sources.tables import Source, Tables
from innledger.sources.workspace import materialize, run_concurrently


def room_unavailable_check(condition: Column) -> ValidationCheck:
    """Build a check that reports the room as unavailable where ``condition`` is true."""
    return ValidationCheck(UNAVAILABLE, "room_id", condition)


def _validate_requests(db: Tables, requests: DataFrame) -> DataFrame:
    """Validate each request independently against column rules, foreign keys and stored stays."""
    blocked = find_blocked_requests(
        requests, prefilter_stays(db["reservations"], requests), by="seq"
    )
    df = requests.join(blocked.withColumn("_taken", lit(True)), "seq", "left")
    parents = prefilter_parent_tables(db, requests, [CUSTOMERS, ROOMS])
    df, foreign_key_checks = look_up_parents(
        df, parents, get_parent_tables(RESERVATIONS)
    )
    column_checks = [
        *build_length_checks(RESERVATIONS, DOMAIN),
        *build_not_null_checks(RESERVATIONS.columns[1:]),
    ]
    return apply_checks(
        df, [*column_checks, *foreign_key_checks, room_unavailable_check(col("_taken"))]
    )


def reject_double_bookings(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Reject currently accepted rows that overlap an earlier accepted booking of the same room."""
    if len(order) == 1:
        sequenced = materialize(df).withColumn("_turn", col(order[0]))
    else:
        sequenced = number_rows(df, order, "_turn")
    rejected = materialize(
        find_rejected_requests(sequenced.filter(is_accepted()), "_turn")
    )
    flagged = sequenced.join(rejected.withColumn("_lost", lit(True)), "_turn", "left")
    return apply_checks(flagged, [room_unavailable_check(col("_lost"))])


def _assign_ids(db: Tables, validated: DataFrame, order: Sequence[str]) -> DataFrame:
    """Assign the next ``reservation_id`` and ``log_id`` values to accepted rows, in ``order``."""
    numbering_task = partial(
        number_rows, validated.filter(is_accepted()), order, "place"
    )
    max_id_tasks = {
        table.key: partial(largest_id, db, table) for table in (RESERVATIONS, LOG)
    }
    numbered, *max_ids = run_concurrently(
        validated.sparkSession, [numbering_task, *max_id_tasks.values()]
    )
    id_columns = {
        key: col("place") + (max_id or 0) for key, max_id in zip(max_id_tasks, max_ids)
    }
    rejected = validated.filter(~is_accepted())
    return numbered.withColumns(id_columns).unionByName(
        rejected, allowMissingColumns=True
    )


def process_reservation_requests(
    db: Tables, requests: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Return each request with its status and new ids, as if inserted one by one in ``order``."""
    return _assign_ids(
        db, reject_double_bookings(_validate_requests(db, requests), order), order
    )


def build_reservation_tables(
    processed: DataFrame, now: TimestampLike | None = None
) -> dict[str, DataFrame]:
    """Build the reservation, quarantine and log rows from processed requests."""
    log = log_rows(processed.filter(is_accepted()), col("log_id"), now)
    return {**split_by_status(processed, RESERVATIONS), "log": log}


def insert_reservations(
    db: Tables, requests: DataFrame, now: TimestampLike | None = None
) -> Tables:
    """Process reservation inserts, accepting or rejecting each individually in ``seq`` order."""
    return build_reservation_tables(
        process_reservation_requests(db, requests, ["seq"]), now
    )


def insert_reservation_statements(
    db: Tables, requests: DataFrame, now: TimestampLike | None = None
) -> Tables:
    """Process reservation inserts as atomic statements, in ``statement_id`` order."""
    stays = requests.dropna(subset=["room_id", "checkin_date", "checkout_date"])
    internal_conflicts = count_conflicts(
        stays, stays, by="seq", label="seq", keys=["statement_id", "room_id"]
    )
    df = _validate_requests(db, requests).join(
        internal_conflicts.toDF("seq", "_count", "_first_seq"), "seq", "left"
    )
    df = materialize(
        apply_checks(df, [room_unavailable_check(col("_first_seq") < col("seq"))])
    )

    accepted_statements = find_accepted_statements(
        abort_statements(df).filter(is_accepted()), "statement_id"
    )
    numbered = _assign_ids(
        db,
        materialize(abort_statements_except(df, accepted_statements)),
        ["statement_id", "seq"],
    )

    # Conflicts with earlier statements can only be attributed once the accepted ones are known.
    aborted = numbered.filter(col("status") == ABORTED)
    external_conflicts = count_conflicts(
        aborted, numbered.filter(is_accepted()), by="seq", label="statement_id"
    )
    with_conflicts = numbered.join(
        external_conflicts.toDF("seq", "_count", "_first_rival"), "seq", "left"
    )
    processed = materialize(
        set_abort_cause(
            with_conflicts,
            room_unavailable_check(col("_first_rival") < col("statement_id")),
        )
    )
    outcomes = {statements_table_name(RESERVATIONS): summarize_statements(processed)}
    return build_reservation_tables(processed, now) | outcomes


def ingest_reservations(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch: str = "reservations",
    on_error: OnError = "quarantine",
    now: TimestampLike | None = None,
) -> DataFrame:
    """Validate reservation requests, store and log accepted ones, and return each one's status."""
    ledger = Ledger(spark, source, output)
    ledger.insert(
        RESERVATIONS, partial(insert_reservations, now=now), batch, on_error=on_error
    )
    results = ledger.verdicts(RESERVATIONS, batch)
    return results.select("seq", "status", "reservation_id", "sqlstate", "message")


def ingest_reservations_atomic(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch: str = "reservation-statements",
    now: TimestampLike | None = None,
) -> DataFrame:
    """Insert group bookings atomically and return the outcome of each statement.

    The first invalid or conflicting row aborts its statement. An aborted statement writes no
    reservations or log entries and does not block any room.
    """
    ledger = Ledger(spark, source, output)
    ledger.insert(RESERVATIONS, partial(insert_reservation_statements, now=now), batch)
    return ledger.statements(RESERVATIONS, batch)
