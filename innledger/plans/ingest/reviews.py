"""Ingest reviews. Any customer may submit any rating, and a stay may have multiple reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from innledger.operators.narrowing import prefilter_parent_tables
from innledger.operators.validation import (
    build_length_checks,
    look_up_parents,
    build_not_null_checks,
)
from innledger.plans.ingest.ledger import Ledger, OnError, resolve_primary_keys
from innledger.plans.ingest.verdicts import DOMAIN, apply_checks, split_by_status
from innledger.schema import REVIEWS, get_parent_tables
from innledger.sources.tables import Source, Tables
from innledger.sources.workspace import materialize


def insert_reviews(
    db: Tables, requests: DataFrame, reserved_from: int | None = None
) -> Tables:
    """Process review inserts: validate columns and foreign keys, then keep or generate ids."""
    parents = get_parent_tables(REVIEWS)
    df, foreign_key_checks = look_up_parents(
        requests, prefilter_parent_tables(db, requests, parents), parents
    )
    checks = [
        *build_length_checks(REVIEWS, DOMAIN),
        *build_not_null_checks(REVIEWS.columns[1:]),
        *foreign_key_checks,
    ]
    processed = resolve_primary_keys(
        db, REVIEWS, materialize(apply_checks(df, checks)), reserved_from
    )
    return split_by_status(processed, REVIEWS)


def to_review_requests(reviews: DataFrame) -> DataFrame:
    """Convert a review feed to requests without ids, using ``review_id`` as the arrival order."""
    return reviews.withColumnRenamed("review_id", "seq")


def ingest_reviews(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch: str = "reviews",
    on_error: OnError = "quarantine",
) -> DataFrame:
    """Validate and store submitted reviews, and return each one's status and any failing column."""
    ledger = Ledger(spark, source, output)
    ledger.insert(REVIEWS, insert_reviews, batch, on_error=on_error)
    results = ledger.verdicts(REVIEWS, batch)
    return results.select(col("seq").alias("review_id"), "status", "column_name")


def append_reviews(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch: str = "reviews",
    on_error: OnError = "quarantine",
) -> DataFrame:
    """Append valid reviews with ids following the last stored id, and return the full table.

    The feed's ids only define the arrival order, and are returned as ``seq``.
    """
    ledger = Ledger(spark, source, output, history=True)
    ledger.insert(
        REVIEWS,
        insert_reviews,
        batch,
        to_review_requests(ledger.source["reviews"]),
        on_error,
    )
    all_reviews = ledger.accepted(REVIEWS).unionByName(
        ledger.opening(REVIEWS), allowMissingColumns=True
    )
    return all_reviews.select("review_id", "seq", *REVIEWS.columns[1:])
