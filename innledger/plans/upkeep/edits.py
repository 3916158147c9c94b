"""Apply edits to stored reservations and log the changes. Room availability is not checked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    inline,
    lit,
    max_by,
    rpad,
    struct,
    when,
)
from pyspark.sql.types import StructType

from innledger.operators.edits import apply_edits
from innledger.operators.narrowing import (
    prefilter_parent_tables,
    prefilter_by_key,
    get_new_records,
)
from innledger.operators.numbering import number_rows
from innledger.operators.validation import (
    build_length_checks,
    look_up_parents,
    build_not_null_checks,
)
from innledger.plans.ingest.ledger import Ledger
from innledger.plans.ingest.verdicts import (
    DOMAIN,
    is_accepted,
    apply_checks,
    quarantine_table_name,
    refused_rows,
)
from innledger.schema import (
    DATETIME,
    LOG,
    RESERVATION_EDITS,
    RESERVATIONS,
    Field,
    get_parent_tables,
)
from innledger.sources.journal import Journal
from innledger.sources.tables import Source, Tables, union_all
from innledger.sources.workspace import materialize

BOOKING_COLUMNS = RESERVATIONS.columns[1:]
EDITED_RESERVATIONS = "edited_reservations"
CHANGE_MESSAGE = "Reservation Changed"

_CHANGES_SCHEMA = (
    "log_id bigint, seq bigint, reservation_id bigint, column_name string, old_value string, "
    "new_value string, log_timestamp timestamp_ntz"
)


def validate_edits(
    db: Tables, edits: DataFrame, journal: Journal
) -> dict[str, DataFrame]:
    """Split the edits not yet recorded in ``journal`` into accepted and quarantine tables.

    The entire edit is rejected if its reservation or a parent row does not exist, or if its
    location exceeds the length limit.
    """
    table_names = RESERVATION_EDITS.name, quarantine_table_name(RESERVATION_EDITS)
    processed = union_all(
        journal.read(name, edits.select("seq").schema) for name in table_names
    )
    new_edits = get_new_records(edits, processed, "seq")
    parents = [RESERVATIONS, *get_parent_tables(RESERVATIONS)]
    joined, foreign_key_checks = look_up_parents(
        new_edits, prefilter_parent_tables(db, edits, parents), parents
    )
    field_checks = [
        *build_length_checks(RESERVATIONS, DOMAIN),
        *build_not_null_checks([RESERVATIONS.key]),
    ]
    checked = materialize(apply_checks(joined, field_checks + foreign_key_checks))
    columns = RESERVATION_EDITS.columns
    accepted = checked.filter(is_accepted()).select(columns)
    return dict(zip(table_names, [accepted, refused_rows(checked, columns)]))


def _format_log_value(struct_column: str, field: Field) -> Column:
    """Format a value as a log string. Timestamps have either six fractional digits or none."""
    text = col(struct_column)[field.name].cast("string")
    if field.type != DATETIME:
        return text
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)


def _build_change_records(applied_edits: DataFrame, last_log_id: int) -> DataFrame:
    change_structs = [
        struct(
            lit(position).alias("position"),
            lit(field.name).alias("column_name"),
            _format_log_value("old", field).alias("old_value"),
            _format_log_value("new", field).alias("new_value"),
        )
        for position, field in enumerate(RESERVATIONS.fields[1:])
    ]
    log_timestamp = col("received_at").alias("log_timestamp")
    unpivoted = applied_edits.select(
        "seq", "reservation_id", log_timestamp, inline(array(*change_structs))
    )
    numbered = number_rows(
        unpivoted.filter("old_value <> new_value"), ["seq", "position"], "log_id"
    )
    return numbered.withColumn("log_id", col("log_id") + last_log_id).drop("position")


def reservation_change_log(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Apply edits to the reservations, and log each change with its old and new value.

    Log ids continue from the exported log. The entries are committed together with the quarantine
    and ``edited_reservations`` tables. Later runs with the same ``output`` apply new edits to
    ``edited_reservations`` incrementally. Returns the full change history.
    """
    ledger = Ledger(spark, source, output, history=True)
    journal, key = ledger.journal, RESERVATIONS.key
    with journal.writing():
        reservations = ledger["reservations"]
        if previous_commits := journal.commits(EDITED_RESERVATIONS):
            edited = journal.latest(EDITED_RESERVATIONS, RESERVATIONS.struct)
            reservations = edited.unionByName(
                reservations.join(edited, key, "left_anti")
            )
        tables = validate_edits(ledger, ledger[RESERVATION_EDITS.name], journal)
        if not previous_commits or not all(df.isEmpty() for df in tables.values()):
            edits = tables[RESERVATION_EDITS.name]
            applied_edits = apply_edits(
                prefilter_by_key(reservations, edits, key), edits, key, BOOKING_COLUMNS
            )
            tables |= _build_edit_tables(
                reservations, materialize(applied_edits), ledger
            )
            journal.commit("edits", tables)
        return journal.read("reservation_changes", StructType.fromDDL(_CHANGES_SCHEMA))


def _build_edit_tables(
    reservations: DataFrame, applied_edits: DataFrame, ledger: Ledger
) -> dict[str, DataFrame]:
    key = RESERVATIONS.key
    latest_edits = applied_edits.groupBy(key).agg(max_by("new", "seq").alias("new"))
    current = coalesce("new", struct(*BOOKING_COLUMNS)).alias("current")
    edited = (
        reservations.join(latest_edits, key, "left")
        .select(key, current)
        .select(key, "current.*")
    )
    changes = _build_change_records(applied_edits, ledger.largest_id(LOG) or 0)
    template = f"{CHANGE_MESSAGE} - Reservation ID: %d, Column: %s, Old: %s, New: %s"
    details = format_string(template, key, "column_name", "old_value", "new_value")
    log = changes.select("log_id", details, lit(CHANGE_MESSAGE), "log_timestamp")
    log = log.toDF(*LOG.columns)
    return {EDITED_RESERVATIONS: edited, "reservation_changes": changes, "log": log}
