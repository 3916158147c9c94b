"""Payment ingestion: derive amounts and dates, validate, assign ids and store.

Any customer may pay for a reservation, any number of times, always at the current full price. A
supplied amount is ignored, and a supplied date must match the reservation date to the second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from innledger.functions.money import total
from innledger.operators.admission import find_key_conflict_statements
from innledger.operators.narrowing import prefilter_parent_tables
from innledger.operators.numbering import fill_missing_keys
from innledger.operators.pricing import (
    has_payment_date_mismatch,
    default_payment_date,
    with_amount_due,
)
from innledger.operators.validation import (
    ValidationCheck,
    check_key_uniqueness,
    look_up_parents,
    build_not_null_checks,
)
from innledger.plans.ingest.ledger import Ledger, OnError, resolve_primary_keys
from innledger.plans.ingest.verdicts import (
    DATE_MISMATCH,
    DOMAIN,
    abort_statements,
    set_abort_cause,
    is_accepted,
    apply_checks,
    split_by_status,
    summarize_statements,
    statements_table_name,
)
from innledger.schema import CUSTOMERS, MONEY, PAYMENT_TYPES, PAYMENTS, RESERVATIONS
from innledger.sources.tables import Source, Tables, open_tables
from innledger.sources.workspace import materialize


def date_mismatch() -> ValidationCheck:
    """Build the check that a supplied payment date matches the reservation date."""
    return ValidationCheck(DATE_MISMATCH, "payment_date", has_payment_date_mismatch())


def _validate_requests(db: Tables, requests: DataFrame) -> DataFrame:
    """Price each request and apply row-level checks. An unknown reservation yields a null amount."""
    db = prefilter_parent_tables(db, requests, [CUSTOMERS, RESERVATIONS])
    priced = with_amount_due(requests, db)
    df, foreign_key_checks = look_up_parents(priced, db, [CUSTOMERS, PAYMENT_TYPES])
    amount_due = col("amount_due")
    checks = [
        date_mismatch(),
        ValidationCheck(
            DOMAIN,
            "amount",
            amount_due.isNotNull() & amount_due.try_cast(MONEY).isNull(),
        ),
        *build_not_null_checks(["customer_id", "reservation_id", "paymenttype_id"]),
        ValidationCheck("not_null", "amount", amount_due.isNull()),
        *foreign_key_checks,
    ]
    return materialize(apply_checks(df, checks))


def _split_payments(processed: DataFrame) -> dict[str, DataFrame]:
    derived_columns = {
        "payment_date": default_payment_date(),
        "amount": col("amount_due").cast(MONEY),
    }
    return split_by_status(processed, PAYMENTS, derived_columns)


def insert_payments(
    db: Tables, requests: DataFrame, reserved_from: int | None = None
) -> Tables:
    """Handle payment inserts, accepting or rejecting each row individually in ``seq`` order."""
    return _split_payments(
        resolve_primary_keys(
            db, PAYMENTS, _validate_requests(db, requests), reserved_from
        )
    )


def insert_payment_statements(db: Tables, requests: DataFrame) -> Tables:
    """Handle payment inserts as atomic statements, processed in ``statement_id`` order."""
    existing = db["payments"]
    df, unique_key_check = check_key_uniqueness(
        _validate_requests(db, requests),
        existing,
        "payment_id",
        is_accepted(),
        within=["statement_id"],
    )
    df = materialize(abort_statements(apply_checks(df, [unique_key_check])))
    conflicting_statements = find_key_conflict_statements(
        df.filter(is_accepted()), "statement_id", "payment_id"
    )
    df = materialize(abort_statements(df, conflicting_statements))

    # Rows reusing an id from an earlier accepted statement are only known once conflicts are resolved.
    rows_with_id = df.dropna(subset=["payment_id"])
    owner_statement_id = col("statement_id").alias("_owner")
    accepted_keys = rows_with_id.filter(is_accepted()).select(
        "payment_id", owner_statement_id
    )
    key_conflicts = (
        rows_with_id.filter(~is_accepted())
        .join(accepted_keys, "payment_id")
        .select("seq", "_owner")
    )
    cross_statement_check = unique_key_check._replace(
        broken=col("_owner") < col("statement_id")
    )
    processed = materialize(
        set_abort_cause(df.join(key_conflicts, "seq", "left"), cross_statement_check)
    )
    processed = fill_missing_keys(
        processed, existing, "payment_id", ["statement_id", "seq"], is_accepted()
    )
    total_amount = total(when(is_accepted(), col("amount_due"))).alias("total_amount")
    return {
        **_split_payments(processed),
        statements_table_name(PAYMENTS): summarize_statements(processed, total_amount),
    }


def ingest_payments(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch: str = "payments",
    on_error: OnError = "quarantine",
) -> DataFrame:
    """Validate and store payments, deriving amounts, dates and ids; return each request's status."""
    ledger = Ledger(spark, source, output)
    ledger.insert(PAYMENTS, insert_payments, batch, on_error=on_error)
    results = ledger.verdicts(PAYMENTS, batch)
    return results.select(
        "seq", "status", "payment_id", "payment_date", "amount", "message"
    )


def ingest_payments_atomic(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch: str = "payment-statements",
) -> DataFrame:
    """Insert each payment statement atomically and return its outcome.

    The first invalid row aborts its statement, which then stores no rows and consumes no ids.
    """
    ledger = Ledger(spark, source, output)
    ledger.insert(PAYMENTS, insert_payment_statements, batch)
    return ledger.statements(PAYMENTS, batch, "total_amount decimal(22,2)")


def assign_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Assign the next available ids, in arrival order, to payment requests that have none."""
    db = open_tables(spark, source)
    is_generated = col("payment_id").isNull().alias("assigned")
    requests = (
        db["payment_requests"].select("seq", "payment_id", is_generated).distinct()
    )
    return fill_missing_keys(materialize(requests), db["payments"], "payment_id")
