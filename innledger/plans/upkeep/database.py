"""Restore the database from an export, rebuild it with validation, and export a table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from innledger.functions.dates import TimestampLike
from innledger.functions.money import cast_to_total_type, coalesce_zero, total
from innledger.operators.pricing import with_amount_due
from innledger.operators.validation import ValidationCheck, look_up_parents
from innledger.plans.ingest.audit_log import build_audit_log_rows
from innledger.plans.ingest.ledger import DatabaseLedger, conform_requests
from innledger.plans.ingest.payments import insert_payments
from innledger.plans.ingest.reservations import (
    insert_reservations,
    reject_double_bookings,
)
from innledger.plans.ingest.reviews import insert_reviews, to_review_requests
from innledger.plans.ingest.verdicts import (
    is_accepted,
    apply_checks,
    quarantine_table_name,
    refused_rows,
)
from innledger.plans.reports.invoices import INVOICE_VIEW, create_invoice_view
from innledger.plans.reports.standard import standard_reports
from innledger.schema import (
    CUSTOMERS,
    DATABASE_TABLES,
    MONEY_TOTAL,
    PARENT_TABLES,
    PAYMENT_TYPES,
    PAYMENTS,
    RESERVATIONS,
    REVIEWS,
    TABLES,
    get_parent_tables,
)
from innledger.sources.catalog import Database
from innledger.sources.journal import Journal
from innledger.sources.tables import (
    ParquetFolder,
    Source,
    Tables,
    get_exported_tables,
    open_tables,
    union_all,
    write_tables,
)
from innledger.sources.workspace import materialize, delete_if_owned, run_concurrently

# Historical payments are never rejected for overflow, so rebuilt amounts need a wider decimal type.
_REBUILT_TABLES = [
    t.with_type("amount", MONEY_TOTAL) if t is PAYMENTS else t for t in DATABASE_TABLES
]


def _insert_all(database: Database, tables: Tables) -> None:
    insert_tasks = [
        partial(database.insert_rows, name, df) for name, df in tables.items()
    ]
    run_concurrently(database.spark, insert_tasks)


def describe_tables(database: Database) -> DataFrame:
    """Return the name, columns and row count of each table, read through the catalog."""
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            lit(",".join(df.columns)).alias("column_names"),
            count("*").alias("row_count"),
        )
        for name, df in database.items()
    )


def load_database(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    name: str = "innledger_restored",
    buckets: int | None = None,
) -> DataFrame:
    """Recreate the database with its nine tables and restore the exported rows into it.

    Insert validation is skipped and the log stays empty. Only reviews, which arrive as a raw feed,
    have duplicates and rows with nulls dropped. For ``buckets`` see :meth:`Database.create_tables`.
    """
    db = open_tables(spark, source)
    database = Database(spark, name, output)
    database.reset()
    database.create_tables(buckets)
    exported_tables = {
        table.name: db[table.name] for table in (*PARENT_TABLES, PAYMENTS)
    }
    _insert_all(
        database, {**exported_tables, "reviews": db["reviews"].dropna().distinct()}
    )
    return describe_tables(database)


def continue_database(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    name: str = "innledger_continued",
    now: TimestampLike | None = None,
) -> DataFrame:
    """Restore the database, then validate and ingest the reservation, payment and review feeds.

    Accepted rows are written to the database's tables and log, so they also appear in its invoice
    view and the reports written alongside it. Returns the row count, maximum id and total of each
    target table and of the view. For further inserts, use a :class:`DatabaseLedger`.
    """
    db = open_tables(spark, source)
    database = Database(spark, name, output)
    database.reset()
    database.create_tables()
    _insert_all(database, get_exported_tables(db))
    create_invoice_view(database)

    ledger = DatabaseLedger(database)
    insert_reservations_fn = partial(insert_reservations, now=now)
    ledger.insert(
        RESERVATIONS, insert_reservations_fn, "reservations", db["reservation_requests"]
    )
    ledger.insert(PAYMENTS, insert_payments, "payments", db["payment_requests"])
    ledger.insert(REVIEWS, insert_reviews, "reviews", to_review_requests(db["reviews"]))
    write_tables(spark, f"{database.folder}/reports", standard_reports(spark, database))

    def summarize_table(table: str, key: str | None, measure: str | None) -> DataFrame:
        return spark.table(database.qualified(table)).agg(
            lit(table).alias("object_name"),
            count("*").alias("row_count"),
            (F.max(key) if key else lit(None)).cast("long").alias("last_id"),
            coalesce_zero(F.sum(measure or lit(0)))
            .cast("decimal(38,2)")
            .alias("total"),
        )

    return union_all(
        [
            summarize_table("reservations", "reservation_id", "number_of_stay"),
            summarize_table("payments", "payment_id", "amount"),
            summarize_table("reviews", "review_id", "rating"),
            summarize_table("log", "log_id", None),
            summarize_table(INVOICE_VIEW, None, "TotalAmount"),
        ]
    )


def attach_database(
    spark: SparkSession, source: str, output: str | None = None, name: str | None = None
) -> DataFrame:
    """Register a folder's tables as a SQL database without copying any data.

    The tables are exposed as read-only views. Existing tables in the database are left unchanged;
    any others missing from the folder are created empty.
    """
    database = Database(spark, name, output)
    database.create()
    database.attach_tables(ParquetFolder(spark, str(source)))
    database.create_tables()
    return describe_tables(database)


def append_table(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    name: str | None = None,
    table: str = "payments",
) -> DataFrame:
    """Append an exported table to a database without validation and return the target table.

    The database and table are created if they do not exist.
    """
    database = Database(spark, name, output, [TABLES[table]])
    database.create()
    database.create_tables()
    database.insert_rows(table, open_tables(spark, source)[table])
    return database[table]


def _rebuild_reservations(database: Database, history: DataFrame) -> DataFrame:
    joined, foreign_key_checks = look_up_parents(
        history, database, get_parent_tables(RESERVATIONS)
    )
    checked = reject_double_bookings(
        apply_checks(joined, foreign_key_checks), ["reservation_id"]
    )
    database.insert_rows(
        "reservations", checked.filter(is_accepted()).select(RESERVATIONS.columns)
    )
    return refused_rows(checked, RESERVATIONS.columns)


def _rebuild_payments(database: Database, history: DataFrame) -> DataFrame:
    priced = with_amount_due(history, database)
    joined, foreign_key_checks = look_up_parents(
        priced, database, [CUSTOMERS, PAYMENT_TYPES]
    )
    reservation_check = ValidationCheck(
        "foreign_key", "reservation_id", col("reservation_date").isNull()
    )
    checked = materialize(
        apply_checks(joined, [*foreign_key_checks, reservation_check])
    )
    derived_columns = {
        "payment_date": col("reservation_date"),
        "amount": col("amount_due"),
    }
    accepted = checked.filter(is_accepted()).withColumns(derived_columns)
    database.insert_rows("payments", accepted.select(PAYMENTS.columns))
    return refused_rows(checked, PAYMENTS.columns)


def _rebuild_reviews(database: Database, history: DataFrame) -> DataFrame:
    tables = insert_reviews(database, conform_requests(REVIEWS, history.distinct()))
    database.insert_rows("reviews", tables["reviews"].drop("seq"))
    return tables[quarantine_table_name(REVIEWS)]


def rebuild_and_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    name: str = "innledger_rebuilt",
    now: TimestampLike | None = None,
) -> DataFrame:
    """Rebuild the database by reloading all history with validation, then publish the reports.

    Reservations keep their ids and are processed in id order; payment dates and amounts are
    recomputed. Rejected rows and the five standard reports are written alongside the tables, and
    the invoice view is created in the database. Returns stored and rejected row counts per table.
    """
    db = open_tables(spark, source)
    database = Database(spark, name, output, _REBUILT_TABLES)
    database.reset()
    database.create_tables()
    _insert_all(
        database, {t.name: db[t.name] for t in PARENT_TABLES if t is not RESERVATIONS}
    )
    rejected = {"reservations": _rebuild_reservations(database, db["reservations"])}
    rejected["payments"], rejected["reviews"], _ = run_concurrently(
        spark,
        [
            lambda: _rebuild_payments(database, db["payments"]),
            lambda: _rebuild_reviews(database, db["reviews"]),
            lambda: database.insert_rows(
                "log", build_audit_log_rows(database["reservations"], now=now)
            ),
        ],
    )
    rejected = write_tables(spark, f"{database.folder}/quarantine", rejected)
    write_tables(spark, f"{database.folder}/reports", standard_reports(spark, database))
    create_invoice_view(database)

    def summarize_table(table: str) -> DataFrame:
        rejected_count = (
            rejected[table].agg(count("*")).scalar() if table in rejected else lit(0)
        )
        amount = (
            coalesce_zero(total("amount"))
            if table == "payments"
            else cast_to_total_type(lit(None))
        )
        totals = database[table].agg(
            count("*").alias("stored_rows"), amount.alias("total_amount")
        )
        return totals.select(
            lit(table).alias("table_name"),
            "stored_rows",
            rejected_count.cast("long").alias("refused_rows"),
            "total_amount",
        )

    return union_all(map(summarize_table, database))


def export_payments(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Dump the payments table to a folder and return the data read back from it.

    Each dump atomically replaces the previous one, so readers never see a partial write. Older
    dumps are then deleted if this application created them; others are superseded but retained.
    """
    journal = Journal(spark, output)
    previous_commits = [
        commit
        for commit, batch in zip(journal.commits(), journal.batches())
        if batch == "dump"
    ]
    dump = journal.commit("dump", {"payments": open_tables(spark, source)["payments"]})
    for commit in previous_commits:
        delete_if_owned(spark, commit)
    return dump["payments"]
