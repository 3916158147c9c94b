"""Calculate stay prices and derive payment amounts and dates from reservations.

The joins have no broadcast hint: Spark broadcasts a price table when its measured size allows,
and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from innledger.functions.money import cast_to_total_type
from innledger.sources.tables import Tables

PRICING_COLUMNS = ["room_id", "service_id", "reservation_item_id", "number_of_stay"]


def with_prices(bookings: DataFrame, db: Tables, how: str = "left") -> DataFrame:
    """Add the current ``service_price``, ``item_price`` and ``room_price``, or null if not found."""
    services = db["services"].select("service_id", col("price").alias("service_price"))
    items = db["reservationitems"].select(
        "reservation_item_id", col("price").alias("item_price")
    )
    rooms = db["rooms"].select("room_id", col("price_per_night").alias("room_price"))
    return (
        bookings.join(services, "service_id", how)
        .join(items, "reservation_item_id", how)
        .join(rooms, "room_id", how)
    )


def stay_charge(price_per_night: Column) -> Column:
    """Multiply a nightly price by the number of nights charged."""
    return cast_to_total_type(col("number_of_stay") * price_per_night)


def list_amount() -> Column:
    """Return the full price of a :func:`with_prices` row. Services and items are charged per night."""
    return stay_charge(col("room_price") + col("service_price") + col("item_price"))


def with_amount_due(payments: DataFrame, db: Tables) -> DataFrame:
    """Add the ``reservation_date`` and the ``amount_due`` of each payment's reservation.

    All payments are preserved. Both columns are null for an unmatched reservation, and the amount
    is also null if any of the three prices is missing.
    """
    reservations = db["reservations"].select(
        "reservation_id", "reservation_date", *PRICING_COLUMNS
    )
    priced = with_prices(payments.join(reservations, "reservation_id", "left"), db)
    return priced.select(
        *payments.columns, "reservation_date", list_amount().alias("amount_due")
    )


def default_payment_date() -> Column:
    """Return the payment date, falling back to the reservation date."""
    return coalesce("payment_date", "reservation_date")


def has_payment_date_mismatch() -> Column:
    """Return whether the payment and reservation dates differ at all; false if either is null."""
    return coalesce(col("payment_date") != col("reservation_date"), lit(False))
