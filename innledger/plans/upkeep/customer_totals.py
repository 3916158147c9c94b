"""Incrementally maintained per-customer payment totals for the top-spender report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, lit, trunc

from innledger.functions.dates import TimestampLike, timestamp_literal
from innledger.operators.narrowing import get_new_records
from innledger.plans.reports.totals import payment_rollup, aggregate_payments
from innledger.sources.journal import Journal, KeyedTable
from innledger.sources.tables import Source, open_tables
from innledger.sources.workspace import materialize

_TOTALS_SCHEMA = (
    "customer_id bigint, payment_count bigint, total_amount decimal(22,2), "
    "first_payment timestamp_ntz, last_payment timestamp_ntz"
)


class CustomerTotals:
    """A table of payment count, total amount and first and last payment date per customer."""

    def __init__(self, spark: SparkSession, output: str | None = None):
        self.journal = Journal(spark, output)
        self.table = KeyedTable(
            self.journal, "customer_totals", _TOTALS_SCHEMA, ["customer_id"]
        )

    def uncounted(self, payments: DataFrame) -> DataFrame:
        """Return the deduplicated payments whose ids have not been processed by any batch."""
        processed_ids = self.journal.read(
            "counted_payments", payments.select("payment_id").schema
        )
        incoming_payments = payments.select(
            "payment_id", "customer_id", "payment_date", "amount"
        )
        return get_new_records(incoming_payments, processed_ids, "payment_id")

    def add(self, batch_id: str, payments: DataFrame) -> None:
        """Upsert totals for only the customers in a batch. Already processed payments are ignored."""
        with self.journal.writing():
            new_payments = materialize(self.uncounted(payments))
            if not new_payments.isEmpty():
                totals = self.table.accumulated(
                    aggregate_payments(new_payments, "customer_id"), *payment_rollup()
                )
                processed_ids = {"counted_payments": new_payments.select("payment_id")}
                self.journal.commit(
                    batch_id, {**processed_ids, **self.table.changed(totals)}
                )

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self.table.read()


def split_payments_by_quarter(
    payments: DataFrame, since: TimestampLike = "2025-01-01"
) -> dict[str, DataFrame]:
    """Split payments into one batch before ``since``, then one per calendar quarter, oldest first."""
    payment_date = col("payment_date")
    recent_payments = payments.filter(payment_date >= timestamp_literal(since))
    batches = {"opening": payments.filter(payment_date < timestamp_literal(since))}
    for (quarter,) in sorted(
        recent_payments.select(trunc(payment_date, "quarter")).distinct().collect()
    ):
        start, end = (add_months(lit(quarter), n).cast("timestamp_ntz") for n in (0, 3))
        batches[str(quarter)] = recent_payments.filter(
            (payment_date >= start) & (payment_date < end)
        )
    return batches


def refresh_customer_totals(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    since: TimestampLike = "2025-01-01",
) -> DataFrame:
    """Update the totals in ``output`` with all unprocessed payments, including late-arriving ones."""
    totals = CustomerTotals(spark, output)
    with totals.journal.writing():
        new_payments = materialize(
            totals.uncounted(open_tables(spark, source)["payments"])
        )
        for batch_id, payments in split_payments_by_quarter(
            new_payments, since
        ).items():
            totals.add(batch_id, payments)
    return totals.read()
