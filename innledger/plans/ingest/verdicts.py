"""Assign a ``status`` to each request and build quarantine rows for rejected requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, when

from innledger.operators.skew import join_aggregate
from innledger.operators.validation import ValidationCheck, first_violation
from innledger.schema import REQUEST_SCHEMA_BY_TABLE, Table

ACCEPTED = "accepted"
DOMAIN = "domain"
UNAVAILABLE = "unavailable"
DATE_MISMATCH = "date_mismatch"
# An otherwise valid row that is rejected because its statement failed.
ABORTED = "aborted"
# An atomic statement reports all of these row-level statuses as "invalid".
_INVALID_STATUSES = (DOMAIN, "not_null", "foreign_key")

# The SQLSTATE and the messages of the two business rules, as client applications expect them.
RULE_SQLSTATE = "45000"
RULE_MESSAGES = {
    UNAVAILABLE: "Room not available for the specified date range",
    DATE_MISMATCH: "Reservation date must match payment date",
}

REASON_COLUMNS = ("status", "column_name", "sqlstate", "message")


class InsertRejectedError(Exception):
    """Raised when a batch that must be stored atomically contains a rejected row."""

    def __init__(
        self, row_key: int, status: str, column: str, sqlstate: str, message: str
    ):
        super().__init__(f"Row {row_key}: {message or f'{status} ({column})'}")
        self.row_key = row_key
        self.status = status
        self.sqlstate = sqlstate


def is_accepted() -> Column:
    """Return a predicate matching rows that have passed every check so far."""
    return col("status") == ACCEPTED


def apply_checks(df: DataFrame, checks: Sequence[ValidationCheck]) -> DataFrame:
    """Set ``status`` and ``column_name`` from each row's first violation, keeping prior rejections.

    Columns whose names start with an underscore are temporary check inputs and are dropped.
    """
    violation = first_violation(checks)
    if "status" in df.columns:
        prior_violation = struct("column_name", col("status").alias("rule"))
        violation = when(is_accepted(), violation).otherwise(prior_violation)
    status_columns = {
        "status": coalesce("_fault.rule", lit(ACCEPTED)),
        "column_name": col("_fault.column_name"),
    }
    validated = df.withColumn("_fault", violation).withColumns(status_columns)
    return validated.drop(*[name for name in validated.columns if name.startswith("_")])


def error_columns() -> list[Column]:
    """Return ``sqlstate`` and ``message`` columns, set where ``status`` names a business rule."""
    status = col("status")
    message = coalesce(
        *[when(status == rule, text) for rule, text in RULE_MESSAGES.items()]
    )
    sqlstate = when(status.isin(*RULE_MESSAGES), RULE_SQLSTATE)
    return [sqlstate.alias("sqlstate"), message.alias("message")]


def quarantine_table_name(table: Table) -> str:
    """Return the name of the table that holds rejected requests for ``table``."""
    return f"{table.name}_quarantine"


def statements_table_name(table: Table) -> str:
    """Return the name of the table that holds statement outcomes for ``table``."""
    return f"{table.name}_statements"


def refused_rows(processed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` from the rejected rows, followed by the rejection reason columns."""
    return processed.filter(~is_accepted()).select(
        *columns, "status", "column_name", *error_columns()
    )


def split_by_status(
    processed: DataFrame, table: Table, derived_columns: dict[str, Column] | None = None
) -> dict[str, DataFrame]:
    """Split requests into rows to append to ``table`` and rows to quarantine.

    Accepted rows get ``derived_columns`` and keep ``seq``, which traces them back to their
    request. Rejected rows keep their submitted values.
    """
    feed = REQUEST_SCHEMA_BY_TABLE[table]
    accepted = processed.filter(is_accepted()).withColumns(derived_columns or {})
    return {
        table.name: accepted.select("seq", *table.columns),
        quarantine_table_name(table): refused_rows(processed, feed.columns),
    }


def abort_statements(df: DataFrame, aborted: DataFrame | None = None) -> DataFrame:
    """Abort the valid rows of statements in ``aborted`` (default: those with a rejected row)."""
    aborted = df.filter(~is_accepted()) if aborted is None else aborted
    flagged = _flag_statements(df, aborted.select("statement_id").distinct())
    return apply_checks(
        flagged, [ValidationCheck(ABORTED, "statement_id", col("_listed"))]
    )


def abort_statements_except(df: DataFrame, accepted_ids: DataFrame) -> DataFrame:
    """Abort the valid rows of every statement not in ``accepted_ids``, which must be distinct."""
    abort_check = ValidationCheck(ABORTED, "statement_id", col("_listed").isNull())
    return apply_checks(_flag_statements(df, accepted_ids), [abort_check])


def _flag_statements(df: DataFrame, statements: DataFrame) -> DataFrame:
    return join_aggregate(
        df, statements.withColumn("_listed", lit(True)), ["statement_id"], "left"
    )


def set_abort_cause(df: DataFrame, check: ValidationCheck) -> DataFrame:
    """Replace the ``aborted`` status with the specific violation on rows that fail ``check``."""
    is_abort_cause = (col("status") == ABORTED) & check.broken
    with_status_reset = df.withColumn("_at_fault", is_abort_cause).withColumn(
        "status", when(is_abort_cause, ACCEPTED).otherwise(col("status"))
    )
    return apply_checks(with_status_reset, [check._replace(broken=col("_at_fault"))])


def summarize_statements(processed: DataFrame, *aggregations: Column) -> DataFrame:
    """Return each statement's row count, status and, if aborted, first failing row and error."""
    status = col("status")
    failed_seq = when(~status.isin(ACCEPTED, ABORTED), col("seq"))
    reported_status = when(status.isin(*_INVALID_STATUSES), "invalid").otherwise(status)
    outcomes = processed.groupBy("statement_id").agg(
        count("*").alias("row_count"),
        coalesce(min_by(reported_status, failed_seq), lit(ACCEPTED)).alias("status"),
        F.min(failed_seq).alias("failed_seq"),
        *aggregations,
    )
    return outcomes.select("*", *error_columns())
