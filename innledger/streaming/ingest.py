"""Streaming ingestion jobs that use the working tables as their state.

Micro-batches are processed in arrival order, and the rows within each one in ``seq`` order.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from innledger.plans.ingest.audit_log import log_details
from innledger.plans.ingest.customers import insert_customers
from innledger.plans.ingest.ledger import DatabaseLedger, Ledger
from innledger.plans.ingest.payments import insert_payments
from innledger.plans.ingest.reservations import insert_reservations
from innledger.plans.ingest.reviews import insert_reviews
from innledger.schema import (
    CUSTOMERS,
    LOG,
    PAYMENT_REQUESTS,
    PAYMENTS,
    RESERVATION_REQUESTS,
    RESERVATIONS,
    REVIEWS,
    Table,
)
from innledger.sources.tables import Source
from innledger.streaming.replay import DEFAULT_DELIVERY_COUNT, replay
from innledger.streaming.runner import start_journaled_stream

GENERATED_ID_START = 1 << 62


def start_ingest(
    requests: DataFrame,
    ledger: Ledger,
    table: Table,
    reserved_from: int = GENERATED_ID_START,
    **trigger,
) -> StreamingQuery:
    """Ingest a stream of customers, bookings, payments or reviews into ``table``.

    A stream cannot know which ids producers will supply later. For tables that accept supplied
    ids, generated ids therefore start at ``reserved_from``, and producers must stay below it.
    """
    if isinstance(ledger, DatabaseLedger):
        raise TypeError(
            "A stream needs a plain Ledger, which may have a database as its source"
        )
    keyed_insert_fns = {
        CUSTOMERS: insert_customers,
        PAYMENTS: insert_payments,
        REVIEWS: insert_reviews,
    }
    insert_fns = {
        target: partial(insert_fn, reserved_from=reserved_from)
        for target, insert_fn in keyed_insert_fns.items()
    }
    insert_fn = {**insert_fns, RESERVATIONS: insert_reservations}[table]
    return start_journaled_stream(
        requests, ledger.journal, partial(ledger.decide, table, insert_fn), **trigger
    )


def stream_reservations(
    spark: SparkSession, source: Source, delivery_count: int = DEFAULT_DELIVERY_COUNT
) -> DataFrame:
    """Replay booking requests and return the accepted ones with their ids and log entries."""
    ledger = Ledger(spark, source)
    start_query = partial(start_ingest, ledger=ledger, table=RESERVATIONS)
    replay(
        spark,
        ledger.source,
        [RESERVATION_REQUESTS],
        start_query,
        delivery_count,
        in_order_of="seq",
    )
    return (
        ledger.accepted(RESERVATIONS)
        .withColumn("log_details", log_details())
        .join(ledger.journal.read("log", LOG.struct), "log_details")
        .select(
            "seq",
            "reservation_id",
            "room_id",
            "checkin_date",
            "checkout_date",
            "log_details",
        )
    )


def stream_payments(
    spark: SparkSession,
    source: Source,
    delivery_count: int = DEFAULT_DELIVERY_COUNT,
    reserved_from: int = GENERATED_ID_START,
) -> DataFrame:
    """Replay payment requests and return the accepted ones with their amounts and dates.

    Payments without an id are assigned one starting at ``reserved_from``.
    """
    ledger = Ledger(spark, source)
    start_query = partial(
        start_ingest, ledger=ledger, table=PAYMENTS, reserved_from=reserved_from
    )
    replay(
        spark,
        ledger.source,
        [PAYMENT_REQUESTS],
        start_query,
        delivery_count,
        in_order_of="seq",
    )
    id_columns = [
        "seq",
        "payment_id",
        "customer_id",
        "reservation_id",
        "paymenttype_id",
    ]
    return ledger.accepted(PAYMENTS).select(*id_columns, "payment_date", "amount")
