"""Reservation version history (SCD Type 2), maintained from edits that may arrive out of order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from innledger.functions.dates import TimestampLike, timestamp_literal
from innledger.operators.edits import apply_edits, build_version_history
from innledger.operators.narrowing import prefilter_by_key
from innledger.plans.upkeep.edits import BOOKING_COLUMNS, validate_edits
from innledger.schema import RESERVATION_EDITS, RESERVATIONS
from innledger.sources.journal import Journal, KeyedTable
from innledger.sources.tables import Source, Tables, open_tables
from innledger.sources.workspace import materialize
from innledger.streaming.replay import DEFAULT_DELIVERY_COUNT, replay
from innledger.streaming.runner import start_journaled_stream

_RESERVATION_KEY = RESERVATIONS.key


def _versions_table(journal: Journal) -> KeyedTable:
    version_ddl = (
        "version bigint, seq bigint, valid_from timestamp_ntz, valid_to timestamp_ntz"
    )
    booking_ddl = ", ".join(
        f"{f.name} {f.type.simpleString()}" for f in RESERVATIONS.fields[1:]
    )
    columns = f"{_RESERVATION_KEY} bigint, {version_ddl}, {booking_ddl}"
    return KeyedTable(
        journal, "reservation_versions", columns, [_RESERVATION_KEY, "version"]
    )


def _with_initial_versions(versions: DataFrame, reservations: DataFrame) -> DataFrame:
    """Add version 0 to ``versions`` for each reservation that is missing it."""
    unedited = reservations.join(
        versions.filter("version = 0"), _RESERVATION_KEY, "left_anti"
    )
    return versions.unionByName(
        unedited.withColumn("version", lit(0)), allowMissingColumns=True
    )


def read_reservation_history(db: Tables, journal: Journal) -> DataFrame:
    """Read the result of :func:`start_reservation_history`. Unedited rows are read from ``db``."""
    return _with_initial_versions(_versions_table(journal).read(), db["reservations"])


def reservations_as_of(history: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Return the highest version of each reservation that had been received by ``as_of``."""
    received = history.filter(
        coalesce(col("valid_from") <= timestamp_literal(as_of), lit(True))
    )
    latest = max_by(struct(*BOOKING_COLUMNS), "version").alias("booking")
    return (
        received.groupBy(_RESERVATION_KEY)
        .agg(latest)
        .select(_RESERVATION_KEY, "booking.*")
    )


def start_reservation_history(
    edits: DataFrame, db: Tables, journal: Journal, **trigger
) -> StreamingQuery:
    """Maintain the history for :func:`read_reservation_history` and quarantine rejected edits.

    A late edit can add, change or invalidate later versions, but never earlier ones. Each batch
    therefore replays a reservation's edits from the last version before its earliest new edit.
    """
    table = _versions_table(journal)
    is_affected = coalesce(col("seq") >= col("since"), lit(False))

    def update_history(batch_df: DataFrame) -> Tables:
        validation_tables = validate_edits(db, batch_df, journal)
        new_edits = validation_tables[RESERVATION_EDITS.name]
        affected_keys = materialize(
            new_edits.groupBy(_RESERVATION_KEY).agg(F.min("seq").alias("since"))
        )
        originals = prefilter_by_key(
            db["reservations"], affected_keys, _RESERVATION_KEY
        )
        existing_versions = _with_initial_versions(
            table.read(affected_keys.select(_RESERVATION_KEY)), originals
        )
        existing_versions = materialize(
            existing_versions.join(affected_keys, _RESERVATION_KEY).drop("valid_to")
        )
        last_unaffected = (
            existing_versions.filter(~is_affected)
            .groupBy(_RESERVATION_KEY)
            .agg(F.max("version").alias("version"))
        )
        base_versions = materialize(
            existing_versions.join(last_unaffected, table.keys).drop("since")
        )

        stored_edits = journal.read(RESERVATION_EDITS.name, RESERVATION_EDITS.struct)
        edits_to_replay = (
            prefilter_by_key(stored_edits, affected_keys, _RESERVATION_KEY)
            .join(affected_keys, _RESERVATION_KEY)
            .filter(is_affected)
            .drop("since")
        )
        applied_edits = apply_edits(
            base_versions,
            new_edits.unionByName(edits_to_replay),
            _RESERVATION_KEY,
            BOOKING_COLUMNS,
        )
        new_versions = applied_edits.filter(col("old") != col("new")).select(
            _RESERVATION_KEY, "seq", col("received_at").alias("valid_from"), "new.*"
        )
        rebuilt_history = build_version_history(
            materialize(base_versions.drop("version").unionByName(new_versions)),
            _RESERVATION_KEY,
        )
        with_base_version = rebuilt_history.join(
            base_versions.select(table.keys), _RESERVATION_KEY
        )
        versions = materialize(
            with_base_version.withColumn("version", expr("version + place - 1"))
        )
        obsolete_versions = existing_versions.filter(is_affected).join(
            versions, table.keys, "left_anti"
        )
        return {**validation_tables, **table.changed(versions, obsolete_versions)}

    return start_journaled_stream(edits, journal, update_history, **trigger)


def stream_reservation_history(
    spark: SparkSession, source: Source, delivery_count: int = DEFAULT_DELIVERY_COUNT
) -> DataFrame:
    """Replay edits in arbitrary order and return the version history of every reservation."""
    db = open_tables(spark, source)
    journal = Journal(spark)
    start_query = partial(start_reservation_history, db=db, journal=journal)
    replay(spark, db, [RESERVATION_EDITS], start_query, delivery_count)
    return read_reservation_history(db, journal)
