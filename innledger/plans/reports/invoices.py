"""Invoices and quotes. Invoices show current list prices alongside the amount paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from innledger.operators.pricing import (
    PRICING_COLUMNS,
    stay_charge,
    list_amount,
    with_prices,
)
from innledger.plans.reports.totals import aggregate_payments
from innledger.sources.catalog import Database
from innledger.sources.tables import Source, Tables, open_tables, write_tables

# Target rows per task on each side of the cross join between payments and reservations.
TILE_ROWS = 2_000
_MAX_TASKS = 100_000

INVOICE_VIEW = "Invoice_Head_Total"
INVOICE_TABLES = (
    "payments",
    "reservations",
    "customers",
    "rooms",
    "services",
    "reservationitems",
)

# Maps invoice columns to source columns. Existing consumers depend on these exact spellings.
INVOICE_COLUMNS = {
    "FirstName": "customers.first_name",
    "LastName": "customers.last_name",
    "email": "customers.email",
    "PhoneNumber": "customers.phone_number",
    "RoomType": "rooms.room_type",
    "RoomPrice": "rooms.price_per_night",
    "NumberOfStay": "reservations.number_of_stay",
    "Services": "services.service_name",
    "ServicesPrices": "services.price",
    "AddititionsNames": "reservationitems.reservation_item_name",
    "AddititionsPrice": "reservationitems.price",
}


def build_invoice_query(
    db: Tables, customer_id: int, tile_rows: int = TILE_ROWS
) -> str:
    """Build the SQL for the invoice view, with a ``{name}`` placeholder for each table.

    All rows share one customer id, so joining on that key would run in a single task. To avoid
    this skew, payments and reservations are each hashed into buckets of about ``tile_rows`` rows,
    and the bucket pairs are distributed across tasks. Bucket counts are fixed from the current
    row counts in ``db``, so rows added later only make the buckets larger.
    """
    customer_filter = col("customer_id") == customer_id
    markers = [
        db[name].filter(customer_filter).select(lit(1).alias(name))
        for name in INVOICE_TABLES[:2]
    ]
    combined = markers[0].unionByName(markers[1], allowMissingColumns=True)
    payment_buckets, booking_buckets = (
        n // tile_rows + 1 for n in combined.agg(*map(count, combined.columns)).first()
    )
    detail_columns = ", ".join(
        f"{column} AS {name}" for name, column in INVOICE_COLUMNS.items()
    )
    repartition_hint = f"/*+ REPARTITION({min(payment_buckets * booking_buckets, _MAX_TASKS)}, paid_lane, booked_lane) */"
    return f"""
        WITH paid AS (
            SELECT {repartition_hint} pmod(hash(payment_id), {payment_buckets}) AS paid_lane,
                explode(sequence(0, {booking_buckets - 1})) AS booked_lane, amount
            FROM {{payments}}
            WHERE customer_id = {customer_id:d}
        ), booked AS (
            SELECT {repartition_hint} explode(sequence(0, {payment_buckets - 1})) AS paid_lane,
                pmod(hash(reservation_id), {booking_buckets}) AS booked_lane, {detail_columns}
            FROM {{reservations}} AS reservations
            JOIN {{rooms}} AS rooms USING (room_id)
            JOIN {{services}} AS services USING (service_id)
            JOIN {{reservationitems}} AS reservationitems USING (reservation_item_id)
            JOIN {{customers}} AS customers USING (customer_id)
            WHERE customer_id = {customer_id:d}
        )
        SELECT {", ".join(INVOICE_COLUMNS)}, amount AS TotalAmount
        FROM booked JOIN paid USING (paid_lane, booked_lane)
    """


def create_invoice_view(database: Database, customer_id: int = 1) -> None:
    """Create the invoice view in a database. The view always reflects the current table data."""
    tables = {table: database.qualified(table) for table in INVOICE_TABLES}
    database.create_view(
        INVOICE_VIEW, build_invoice_query(database, customer_id).format(**tables)
    )


def invoice(
    spark: SparkSession,
    source: Source,
    customer_id: int = 1,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Register and read the invoice temp view, a cross join of a customer's payments and bookings.

    The view joins by customer, not by reservation, so p payments and r reservations produce p * r
    rows. Use :func:`invoice_by_reservation` for one row per payment.
    """
    db = open_tables(spark, source)
    tables = {name: db[name] for name in INVOICE_TABLES}
    view = spark.sql(build_invoice_query(tables, customer_id, tile_rows), **tables)
    view.createOrReplaceTempView(INVOICE_VIEW)
    return spark.table(INVOICE_VIEW)


def invoice_by_reservation(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    customer_id: int | None = None,
) -> DataFrame:
    """Write one invoice line per payment, enriched with its reservation details."""
    db = open_tables(spark, source)
    aliased_tables = {name: db[name].alias(name) for name in INVOICE_TABLES}
    payments = aliased_tables["payments"]
    if customer_id is not None:
        payments = payments.filter(col("customer_id") == customer_id)
    invoice_lines = (
        payments.join(
            aliased_tables["reservations"].drop("customer_id"), "reservation_id"
        )
        .join(aliased_tables["rooms"], "room_id")
        .join(aliased_tables["customers"], "customer_id")
        .join(aliased_tables["services"], "service_id")
        .join(aliased_tables["reservationitems"], "reservation_item_id")
        .select(
            "payment_id",
            "customer_id",
            "reservation_id",
            *[col(column).alias(name) for name, column in INVOICE_COLUMNS.items()],
            col("amount").alias("TotalAmount"),
        )
    )
    return write_tables(spark, output, {"invoice_lines": invoice_lines})[
        "invoice_lines"
    ]


def invoice_view_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute how much the invoice view overstates each customer's payments, without building it."""
    db = open_tables(spark, source)
    reservation_counts = (
        with_prices(db["reservations"], db, "inner")
        .groupBy("customer_id")
        .agg(count("*").alias("reservation_count"))
    )
    # A 15-digit count gives the product a precision of exactly 38, so no decimal scale is lost.
    view_amount = col("total_amount") * col("reservation_count").cast("decimal(15,0)")
    return (
        aggregate_payments(db["payments"], "customer_id")
        .join(reservation_counts, "customer_id")
        .join(db["customers"], "customer_id")
        .select(
            "customer_id",
            "payment_count",
            "reservation_count",
            (col("payment_count") * col("reservation_count")).alias("view_rows"),
            col("total_amount").alias("paid_amount"),
            view_amount.alias("view_amount"),
            (view_amount - col("total_amount"))
            .cast("decimal(38,2)")
            .alias("overstated_amount"),
        )
    )


def quote_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Price every booking request, valid or not, with a breakdown by room, service and item."""
    db = open_tables(spark, source)
    requests = db["reservation_requests"].select("seq", *PRICING_COLUMNS).distinct()
    charges = [
        stay_charge(col(f"{c}_price")).alias(f"{c}_amount")
        for c in ("room", "service", "item")
    ]
    return with_prices(requests, db).select(
        "seq", *charges, list_amount().alias("total_amount")
    )
