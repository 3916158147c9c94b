"""Customer inserts and upserts. Emails and phone numbers need not be unique."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, max_by, struct, when

from innledger.operators.validation import (
    ValidationCheck,
    checked_date,
    build_date_check,
    build_length_checks,
    build_not_null_checks,
)
from innledger.plans.ingest.ledger import Ledger, OnError, resolve_primary_keys
from innledger.plans.ingest.verdicts import (
    DOMAIN,
    apply_checks,
    quarantine_table_name,
    split_by_status,
)
from innledger.schema import CUSTOMERS
from innledger.sources.journal import Journal
from innledger.sources.tables import Source, Tables, open_tables

_DETAIL_COLUMNS = CUSTOMERS.columns[1:]


def _build_column_checks(required_columns: list[str]) -> list[ValidationCheck]:
    birth_date_check = build_date_check("date_of_birth", DOMAIN)
    return [
        *build_length_checks(CUSTOMERS, DOMAIN),
        birth_date_check,
        *build_not_null_checks(required_columns),
    ]


def _split_accepted_rejected(validated: DataFrame) -> dict[str, DataFrame]:
    parsed_columns = {"date_of_birth": checked_date(col("date_of_birth"))}
    return split_by_status(validated, CUSTOMERS, parsed_columns)


def insert_customers(
    db: Tables, requests: DataFrame, reserved_from: int | None = None
) -> Tables:
    """Handle customer inserts: validate requests, check supplied ids and generate missing ones."""
    validated = apply_checks(requests, _build_column_checks(_DETAIL_COLUMNS))
    return _split_accepted_rejected(
        resolve_primary_keys(db, CUSTOMERS, validated, reserved_from)
    )


def ingest_customers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch: str = "customers",
    on_error: OnError = "quarantine",
) -> DataFrame:
    """Validate incoming customers, assign ids and store them; return each request's status."""
    ledger = Ledger(spark, source, output)
    ledger.insert(CUSTOMERS, insert_customers, batch, on_error=on_error)
    return ledger.verdicts(CUSTOMERS, batch).select(
        "seq", "status", "customer_id", "date_of_birth"
    )


def upsert_customers(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert customers on ``customer_id``, using the latest valid request for each id.

    Commits the merged table, with each customer's ``outcome``, and the rejected requests. If
    ``output`` already contains a merged table, that table is the merge target.
    """
    db = open_tables(spark, source)
    journal = Journal(spark, output)
    previous_commits = journal.commits("customers")
    existing = (
        journal.latest("customers", CUSTOMERS.struct)
        if previous_commits
        else db["customers"]
    )
    requests = _split_accepted_rejected(
        apply_checks(db["customer_requests"], _build_column_checks(CUSTOMERS.columns))
    )
    details = struct(*_DETAIL_COLUMNS)
    latest = (
        requests["customers"]
        .groupBy("customer_id")
        .agg(max_by(details, "seq").alias("new"))
    )
    old, new = col("old"), col("new")
    outcome = (
        when(old.isNull(), "inserted")
        .when(old != new, "updated")
        .otherwise("unchanged")
    )
    merged = (
        existing.select("customer_id", details.alias("old"))
        .join(latest, "customer_id", "full")
        .select(
            "customer_id", coalesce(new, old).alias("details"), outcome.alias("outcome")
        )
        .select("customer_id", "details.*", "outcome")
    )
    quarantine_name = quarantine_table_name(CUSTOMERS)
    tables = {
        "customers": merged,
        quarantine_name: requests[quarantine_name].distinct(),
    }
    return journal.commit("upsert", tables)["customers"]
