"""Schemas for the hotel's tables and feeds: columns, types, value constraints and foreign keys.

Readers, the catalog and all integrity checks are driven by these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INTEGER = IntegerType()
TEXT = StringType()
DATE = DateType()
DATETIME = TimestampNTZType()
MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)

# Service, reservation item and payment type ids must fit in a signed byte.
CODE_RANGE = (-128, 127)
# Free text is limited in UTF-8 bytes; names and labels are limited in characters.
FREE_TEXT_BYTES = 65_535
# Dates before this year are not accepted as input.
FIRST_YEAR = 1000


@dataclass(frozen=True)
class Field:
    """A column definition and its value constraints."""

    name: str
    type: DataType
    max_chars: int | None = None
    max_bytes: int | None = None
    bounds: tuple[int, int] | None = None


@dataclass(frozen=True)
class Table:
    """The schema of a table or feed. The first column is the key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def struct(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def with_type(self, column: str, new_type: DataType) -> Table:
        """Return a copy of this schema with the type of ``column`` set to ``new_type``."""
        fields = (
            replace(f, type=new_type) if f.name == column else f for f in self.fields
        )
        return replace(self, fields=tuple(fields))


CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", ID),
        Field("first_name", TEXT, max_chars=50),
        Field("last_name", TEXT, max_chars=50),
        Field("email", TEXT, max_chars=100),
        Field("date_of_birth", DATE),
        Field("origin", TEXT, max_chars=50),
        Field("phone_number", TEXT, max_chars=20),
    ),
)
ROOMS = Table(
    "rooms",
    (
        Field("room_id", ID),
        Field("room_number", INTEGER),
        Field("room_type", TEXT, max_chars=50),
        Field("price_per_night", MONEY),
    ),
)
SERVICES = Table(
    "services",
    (
        Field("service_id", ID, bounds=CODE_RANGE),
        Field("service_name", TEXT, max_chars=255),
        Field("price", MONEY),
    ),
)
RESERVATION_ITEMS = Table(
    "reservationitems",
    (
        Field("reservation_item_id", ID, bounds=CODE_RANGE),
        Field("reservation_item_name", TEXT, max_chars=50),
        Field("price", MONEY),
    ),
)
PAYMENT_TYPES = Table(
    "payment_type",
    (
        Field("paymenttype_id", ID, bounds=CODE_RANGE),
        Field("paymenttype_name", TEXT, max_chars=20),
    ),
)
RESERVATIONS = Table(
    "reservations",
    (
        Field("reservation_id", ID),
        Field("customer_id", ID),
        Field("service_id", ID, bounds=CODE_RANGE),
        Field("reservation_item_id", ID, bounds=CODE_RANGE),
        Field("room_id", ID),
        Field("reservation_date", DATETIME),
        Field("reservation_location", TEXT, max_chars=50),
        Field("number_of_stay", INTEGER),
        Field("checkin_date", DATETIME),
        Field("checkout_date", DATETIME),
    ),
)
PAYMENTS = Table(
    "payments",
    (
        Field("payment_id", ID),
        Field("customer_id", ID),
        Field("reservation_id", ID),
        Field("payment_date", DATETIME),
        Field("paymenttype_id", ID, bounds=CODE_RANGE),
        Field("amount", MONEY),
    ),
)
REVIEWS = Table(
    "reviews",
    (
        Field("review_id", ID),
        Field("customer_id", ID),
        Field("reservation_id", ID),
        Field("rating", INTEGER),
        Field("comments", TEXT, max_bytes=FREE_TEXT_BYTES),
    ),
)
LOG = Table(
    "log",
    (
        Field("log_id", ID),
        Field("log_details", TEXT, max_bytes=FREE_TEXT_BYTES),
        Field("msg", TEXT, max_chars=255),
        Field("log_timestamp", DATETIME),
    ),
)

PARENT_TABLES = (
    CUSTOMERS,
    ROOMS,
    SERVICES,
    RESERVATION_ITEMS,
    PAYMENT_TYPES,
    RESERVATIONS,
)
CHILD_TABLES = (RESERVATIONS, PAYMENTS, REVIEWS)
DATABASE_TABLES = (*PARENT_TABLES, PAYMENTS, REVIEWS, LOG)

# Every request is tagged on arrival with a sequence number, statement id and timestamp.
_SEQ = Field("seq", ID)
_RECEIVED_AT = Field("received_at", DATETIME)
_REQUEST_METADATA_FIELDS = (_SEQ, Field("statement_id", ID), _RECEIVED_AT)

CUSTOMER_REQUESTS = Table(
    "customer_requests",
    _REQUEST_METADATA_FIELDS + CUSTOMERS.with_type("date_of_birth", TEXT).fields,
)
RESERVATION_REQUESTS = Table(
    "reservation_requests", _REQUEST_METADATA_FIELDS + RESERVATIONS.fields[1:]
)
PAYMENT_REQUESTS = Table("payment_requests", _REQUEST_METADATA_FIELDS + PAYMENTS.fields)
KEY_CHANGES = Table(
    "key_changes",
    (
        Field("seq", ID),
        Field("change_kind", TEXT),
        *(
            Field(name, ID)
            for table in PARENT_TABLES
            for name in (table.key, f"new_{table.key}")
        ),
    ),
)

# An edit is a partial update: updated columns hold their new value and the others are null.
RESERVATION_EDITS = Table(
    "reservation_edits", (_SEQ, _RECEIVED_AT, *RESERVATIONS.fields)
)
PRICE_LIST_REQUESTS = {
    table: Table(f"{table.name}_requests", (_SEQ, *table.fields))
    for table in (ROOMS, SERVICES, RESERVATION_ITEMS, PAYMENT_TYPES)
}

# Exports store the reviews and log tables under these names, separate from the review feed.
EXPORT_BY_TABLE = {
    table: replace(table, name=f"stored_{table.name}") for table in (REVIEWS, LOG)
}

FEEDS = (
    CUSTOMER_REQUESTS,
    RESERVATION_REQUESTS,
    PAYMENT_REQUESTS,
    KEY_CHANGES,
    RESERVATION_EDITS,
)
TABLES = {
    table.name: table
    for table in (
        *DATABASE_TABLES,
        *EXPORT_BY_TABLE.values(),
        *FEEDS,
        *PRICE_LIST_REQUESTS.values(),
    )
}

# The source feed for each table. The review feed has the same schema as its target table.
FEED_BY_TABLE = {
    CUSTOMERS: CUSTOMER_REQUESTS,
    RESERVATIONS: RESERVATION_REQUESTS,
    PAYMENTS: PAYMENT_REQUESTS,
    REVIEWS: REVIEWS,
}

# The schema of an insert batch for each table; all start with the sequence number.
REQUEST_SCHEMA_BY_TABLE = {
    **FEED_BY_TABLE,
    **PRICE_LIST_REQUESTS,
    REVIEWS: replace(REVIEWS, fields=(_SEQ, *REVIEWS.fields)),
}


def get_parent_tables(child: Table) -> list[Table]:
    """Return the tables that ``child`` references, in column order.

    A column with the same name as another table's key is a foreign key to that table.
    """
    parent_by_key = {parent.key: parent for parent in PARENT_TABLES}
    return [
        parent_by_key[column] for column in child.columns[1:] if column in parent_by_key
    ]
