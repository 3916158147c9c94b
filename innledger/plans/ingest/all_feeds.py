"""Standard load: ingest all four feeds in order, then refresh the reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from innledger.functions.dates import TimestampLike
from innledger.plans.ingest.customers import insert_customers
from innledger.plans.ingest.ledger import Ledger
from innledger.plans.ingest.payments import insert_payments
from innledger.plans.ingest.reservations import insert_reservations
from innledger.plans.ingest.reviews import insert_reviews
from innledger.plans.reports.standard import standard_reports
from innledger.schema import CUSTOMERS, PAYMENTS, RESERVATIONS, REVIEWS
from innledger.sources.tables import Source, union_all


def ingest_all_feeds(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batch: str = "load",
    now: TimestampLike | None = None,
) -> DataFrame:
    """Ingest customers, reservations, payments and reviews, then refresh the standard reports.

    Each feed sees the rows accepted before it, so a new customer can book, pay and review in one
    load. A rerun with the same ``output`` picks up only unprocessed requests.
    Returns the number of requests per table and status, with the range of stored ids.
    """
    ledger = Ledger(spark, source, output)
    handlers = {
        CUSTOMERS: insert_customers,
        RESERVATIONS: partial(insert_reservations, now=now),
        PAYMENTS: insert_payments,
        REVIEWS: insert_reviews,
    }
    results = []
    for table, handler in handlers.items():
        table_batch = f"{batch}-{table.name}"
        ledger.insert(table, handler, table_batch)
        columns = [
            lit(table.name).alias("table_name"),
            "status",
            col(table.key).alias("id"),
        ]
        results.append(ledger.verdicts(table, table_batch).select(columns))
    if ledger.journal.batches()[-1] != f"{batch}-reports":
        ledger.journal.commit(f"{batch}-reports", standard_reports(spark, ledger))
    return (
        union_all(results)
        .groupBy("table_name", "status")
        .agg(
            count("*").alias("row_count"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )
