"""Ingest rooms, services, extras and payment types. Duplicate keys would fan out pricing joins."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from innledger.operators.validation import (
    build_length_checks,
    check_key_uniqueness,
    build_not_null_checks,
    build_range_checks,
)
from innledger.plans.ingest.ledger import Ledger, OnError
from innledger.plans.ingest.verdicts import (
    ACCEPTED,
    DOMAIN,
    is_accepted,
    apply_checks,
    split_by_status,
)
from innledger.schema import PRICE_LIST_REQUESTS, Table
from innledger.sources.tables import Source, Tables, union_all
from innledger.sources.workspace import materialize


def insert_price_list(db: Tables, requests: DataFrame, table: Table) -> Tables:
    """Process inserts for one price list. Keys are required; keep the first valid row per key."""
    domain_checks = [
        *build_range_checks(table, DOMAIN),
        *build_length_checks(table, DOMAIN),
    ]
    validated = apply_checks(
        requests, [*domain_checks, *build_not_null_checks(table.columns)]
    )
    df, unique_key_check = check_key_uniqueness(
        validated, db[table.name], table.key, is_accepted()
    )
    return split_by_status(materialize(apply_checks(df, [unique_key_check])), table)


def ingest_price_lists(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch: str = "price-lists",
    on_error: OnError = "quarantine",
) -> DataFrame:
    """Validate and store new entries for the four price lists, and return each request's status.

    The source may provide a ``<table>_requests`` feed for each list, containing ``seq`` and the
    table's columns.
    """
    ledger = Ledger(spark, source, output)
    results = []
    for table, feed in PRICE_LIST_REQUESTS.items():
        table_batch = f"{batch}-{table.name}"
        if feed.name in ledger.source:
            ledger.insert(
                table,
                partial(insert_price_list, table=table),
                table_batch,
                on_error=on_error,
            )
        accepted = ledger.accepted(table, table_batch).withColumn(
            "status", lit(ACCEPTED)
        )
        id_columns = [
            lit(table.name).alias("table_name"),
            "seq",
            col(table.key).alias("row_key"),
        ]
        for df in (accepted, ledger.refused(table, table_batch)):
            results.append(df.select(*id_columns, "status"))
    return union_all(results)
