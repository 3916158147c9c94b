"""Tests for the output of the ingestion jobs and their behaviour on reruns."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, localtimestamp

from innledger.plans.ingest import all_feeds
from innledger.plans.ingest.audit_log import reservation_audit_log
from innledger.plans.ingest.customers import (
    ingest_customers,
    insert_customers,
    upsert_customers,
)
from innledger.plans.ingest.ledger import DatabaseLedger, Ledger
from innledger.plans.ingest.monthly import ingest_reservations_by_month
from innledger.plans.ingest.payments import (
    ingest_payments,
    ingest_payments_atomic,
    insert_payments,
)
from innledger.plans.ingest.price_lists import ingest_price_lists
from innledger.plans.ingest.reservations import (
    ingest_reservations,
    ingest_reservations_atomic,
    insert_reservations,
)
from innledger.plans.ingest.reviews import (
    append_reviews,
    ingest_reviews,
    insert_reviews,
    to_review_requests,
)
from innledger.plans.ingest.verdicts import InsertRejectedError
from innledger.plans.reports.guests import top_customers
from innledger.plans.reports.invoices import INVOICE_VIEW, create_invoice_view
from innledger.plans.reports.ratings import rating_by_location
from innledger.plans.upkeep.customer_totals import refresh_customer_totals
from innledger.plans.upkeep.database import load_database
from innledger.plans.upkeep.edits import reservation_change_log
from innledger.schema import CUSTOMERS, PAYMENTS, RESERVATIONS, REVIEWS
from innledger.sources.catalog import Database
from innledger.sources.journal import Journal, read_published_tables
from innledger.sources.tables import open_tables
from tests.support import (
    ONE_ROOM,
    assert_same_rows,
    create_df,
    read_table,
    collect_tuples,
    write_hotel,
)

BOOKED_AT = datetime(2026, 1, 5, 9)
NOW = datetime(2026, 7, 1)
PARTIAL_MARCH_FILTER = "month(received_at) = 3 AND seq < 700"


def add_request_metadata(*rows):
    return [
        dict(row, seq=n, statement_id=n, received_at=BOOKED_AT)
        for n, row in enumerate(rows, 1)
    ]


def booking(customer_id, checkin_day, checkout_day):
    return {
        **dict.fromkeys(["service_id", "reservation_item_id", "room_id"], 1),
        "customer_id": customer_id,
        "reservation_date": BOOKED_AT,
        "reservation_location": "Harbour",
        "number_of_stay": checkout_day - checkin_day,
        "checkin_date": datetime(2026, 2, checkin_day, 12),
        "checkout_date": datetime(2026, 2, checkout_day, 12),
    }


@pytest.fixture(scope="module")
def inn(tmp_path_factory):
    """Write a one-room dataset in which a synthetic new customer books, pays and reviews."""
    customer = dict(
        first_name="Ada", last_name="Test", email="", origin="Nowhere", phone_number=""
    )
    tables = {
        **ONE_ROOM,
        "reservations": [{"reservation_id": 40, **booking(9, 1, 5)}],
        "customer_requests": add_request_metadata(
            {**customer, "date_of_birth": "1990-01-01"}
        ),
        "reservation_requests": add_request_metadata(
            booking(2, 10, 13), booking(1, 10, 13), booking(1, 4, 6)
        ),
        "payment_requests": add_request_metadata(
            dict(customer_id=1, reservation_id=41, paymenttype_id=1)
        ),
        "reviews": [
            dict(review_id=8, customer_id=1, reservation_id=41, rating=5, comments="")
        ],
    }
    return write_hotel(tmp_path_factory.mktemp("inn"), tables)


@pytest.fixture(scope="module")
def loaded(spark, inn, tmp_path_factory):
    """Return the summary and ledger of a full load retried after failing at the payments step."""
    output_dir = str(tmp_path_factory.mktemp("ledger"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(all_feeds, "insert_payments", lambda *_: 1 / 0)
        all_feeds.ingest_all_feeds(spark, inn, output_dir, now=NOW)
    return all_feeds.ingest_all_feeds(spark, inn, output_dir, now=NOW), Ledger(
        spark, inn, output_dir
    )


def test_each_feed_is_validated_against_previously_accepted_rows(loaded):
    summary, _ = loaded
    expected = [
        ("customers", "accepted", 1, 1, 1),
        ("reservations", "accepted", 1, 41, 41),
        ("reservations", "foreign_key", 1, None, None),
        ("reservations", "unavailable", 1, None, None),
        ("payments", "accepted", 1, 1, 1),
        ("reviews", "accepted", 1, 8, 8),
    ]
    assert_same_rows(summary, expected)


def test_load_logs_reservations_and_publishes_reports(spark, loaded):
    _, ledger = loaded
    message = "Room Reserved - Reservation ID: 41, Room ID: 1"
    assert collect_tuples(ledger["log"]) == [(1, message, "Room Reserved", NOW)]
    published = ledger.journal.latest(
        "top_customers", top_customers(spark, ledger).schema
    )
    assert collect_tuples(published) == [("Ada", "Test", Decimal(300))]


def test_rerunning_completed_load_is_idempotent(spark, inn, loaded):
    summary, ledger = loaded
    commits = ledger.journal.commits()
    assert_same_rows(
        all_feeds.ingest_all_feeds(spark, inn, ledger.journal.folder), summary
    )
    assert ledger.journal.commits() == commits


def test_layered_ledger_reads_batches_added_later_to_base_ledger(spark, inn):
    base_ledger = Ledger(spark, inn)
    layered_ledger = Ledger(spark, base_ledger)
    assert layered_ledger["customers"].isEmpty()
    base_ledger.insert(CUSTOMERS, insert_customers, "new-guest")
    assert collect_tuples(layered_ledger["customers"].select("first_name")) == [
        ("Ada",)
    ]


def test_rejected_row_fails_batch_when_on_error_is_raise(spark, inn, loaded, tmp_path):
    requests = open_tables(spark, inn)["reservation_requests"].filter("customer_id = 1")
    existing = loaded[1]["reservations"].filter("reservation_id = 40")
    db = {**loaded[1], "reservations": existing, "reservation_requests": requests}
    with pytest.raises(
        InsertRejectedError, match="Row 3: Room not available"
    ) as exc_info:
        ingest_reservations(spark, db, str(tmp_path), on_error="raise")
    assert exc_info.value.sqlstate == "45000" and not list(tmp_path.iterdir())


def test_payment_id_date_and_amount_default_without_repricing_existing_rows(
    spark, loaded
):
    repriced_rooms = loaded[1]["rooms"].withColumn(
        "price_per_night", col("price_per_night") + 100
    )
    ledger = Ledger(spark, {**loaded[1], "rooms": repriced_rooms})
    schema = "paymenttype_id int, reservation_id int, customer_id int, seq int"
    batch = create_df(spark, [(1, 41, 1, 1)], schema)
    for batch_id in ("first", "repeated"):
        ledger.insert(PAYMENTS, insert_payments, batch_id, batch, on_error="raise")
    payments = ledger["payments"].select("payment_id", "payment_date", "amount")
    assert_same_rows(
        payments, [(1, BOOKED_AT, Decimal(300)), (2, BOOKED_AT, Decimal(600))]
    )


@pytest.mark.parametrize(
    ("job", "table", "feed"),
    [
        (ingest_reservations_atomic, RESERVATIONS, "reservation_requests"),
        (ingest_payments_atomic, PAYMENTS, "payment_requests"),
    ],
)
def test_only_accepted_statements_insert_rows(spark, odd, tmp_path, job, table, feed):
    accepted_ids = {
        row[0]
        for row in collect_tuples(job(spark, odd, str(tmp_path)))
        if row[2] == "accepted"
    }
    statement_by_seq = {
        row["seq"]: row["statement_id"] for row in read_table(odd, feed)
    }
    inserted_seqs = {
        seq
        for seq, statement_id in statement_by_seq.items()
        if statement_id in accepted_ids
    }
    ledger = Ledger(spark, odd, str(tmp_path))
    assert inserted_seqs
    assert_same_rows(ledger.accepted(table).dropna().select("seq"), zip(inserted_seqs))
    assert_same_rows(
        ledger.refused(table).select("seq"), zip(set(statement_by_seq) - inserted_seqs)
    )
    keys = collect_tuples(ledger[table.name].select(table.key))
    assert (
        len(keys)
        == len(set(keys))
        == len(read_table(odd, table.name)) + len(inserted_seqs)
    )
    log_count = len(inserted_seqs) if table is RESERVATIONS else 0
    assert_same_rows(ledger["log"].select("log_id"), zip(range(1, log_count + 1)))


def test_audit_log_batch_continues_id_sequence_and_shares_current_timestamp(
    spark, odd, tmp_path
):
    row_count = len(read_table(odd, "reservations"))
    reservation_audit_log(spark, odd, str(tmp_path), batch="first", now=NOW)
    second_batch = reservation_audit_log(spark, odd, str(tmp_path), batch="second")
    assert_same_rows(
        second_batch.select("log_id"), zip(range(row_count + 1, 2 * row_count + 1))
    )
    [(age,)] = collect_tuples(
        second_batch.select(localtimestamp() - col("log_timestamp")).distinct()
    )
    assert timedelta(0) <= age < timedelta(minutes=10)


def test_customer_upsert_is_idempotent(spark, odd, tmp_path):
    first_run = upsert_customers(spark, odd, str(tmp_path))
    quarantined = read_published_tables(spark, str(tmp_path))["customers_quarantine"]
    assert set(collect_tuples(quarantined.select("status"))) == {
        ("domain",),
        ("not_null",),
    }
    second_run = upsert_customers(spark, odd, str(tmp_path))
    assert_same_rows(second_run, first_run.withColumn("outcome", lit("unchanged")))


def run_incrementally(spark, source_dir, output_dir, job, feed, initial_filter):
    """Run the job on a partial then full feed, check a rerun is a no-op, and return the result."""
    db = open_tables(spark, source_dir)
    job(spark, {**db, feed: db[feed].filter(initial_filter)}, output_dir)
    rows = collect_tuples(job(spark, source_dir, output_dir))
    commits = Journal(spark, output_dir).commits()
    assert_same_rows(job(spark, source_dir, output_dir), rows)
    assert len(commits) > 1 and Journal(spark, output_dir).commits() == commits
    return rows


@pytest.mark.parametrize(
    ("job", "feed", "part"),
    [
        (ingest_reservations, "reservation_requests", "seq < 700"),
        (ingest_reviews, "reviews", "review_id % 2 = 0"),
        (append_reviews, "reviews", "review_id < 100"),
        (reservation_change_log, "reservation_edits", "seq < 400"),
        (ingest_reservations_by_month, "reservation_requests", PARTIAL_MARCH_FILTER),
        (refresh_customer_totals, "payments", "payment_id % 2 = 0"),
    ],
)
def test_incremental_load_matches_full_load(spark, odd, tmp_path, job, feed, part):
    incremental_rows = run_incrementally(spark, odd, str(tmp_path), job, feed, part)
    assert_same_rows(job(spark, odd), incremental_rows)


@pytest.mark.parametrize(
    ("job", "feed"),
    [(ingest_payments, "payment_requests"), (ingest_customers, "customer_requests")],
)
def test_incremental_load_returns_one_status_per_request(
    spark, odd, tmp_path, job, feed
):
    incremental_rows = run_incrementally(
        spark, odd, str(tmp_path), job, feed, "seq % 2 = 0"
    )
    assert sorted(row[0] for row in incremental_rows) == sorted(
        {row["seq"] for row in read_table(odd, feed)}
    )


def test_inserts_update_restored_database_and_view_after_crash(spark, inn):
    feeds = open_tables(spark, inn)
    review_rows = [(70, 9, 40, 2, "")]
    export = {**feeds, "reviews": create_df(spark, review_rows, REVIEWS.struct.toDDL())}
    load_database(spark, export, name="inn")
    database = Database(spark, "inn")
    create_invoice_view(database)
    assert collect_tuples(Ledger(spark, database)["reviews"]) == review_rows

    ledger = DatabaseLedger(database)
    ledger.insert(CUSTOMERS, insert_customers, "guest", feeds["customer_requests"])

    def fail_on_log_insert(table, df):
        if table == "log":
            raise OSError("lost between two tables")
        Database.insert_rows(database, table, df)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(database, "insert_rows", fail_on_log_insert)
        ledger.insert(
            RESERVATIONS, insert_reservations, "stay", feeds["reservation_requests"]
        )
    ledger = DatabaseLedger(Database(spark, "inn"))
    ledger.insert(PAYMENTS, insert_payments, "payment", feeds["payment_requests"])
    ledger.insert(
        REVIEWS, insert_reviews, "review", to_review_requests(feeds["reviews"])
    )

    assert database["reservations"].count() == 2 and database["log"].count() == 1
    assert collect_tuples(spark.table(f"inn.{INVOICE_VIEW}").select("TotalAmount")) == [
        (300,)
    ]
    assert_same_rows(database["reviews"].select("review_id"), [(70,), (71,)])
    assert collect_tuples(rating_by_location(spark, database)) == [
        ("Harbour", Decimal("3.5"))
    ]


def test_duplicate_price_list_key_is_rejected(spark, inn, tmp_path):
    rows = [(1, 1, "Tea", 1), (2, 2, None, 2), (3, 2, "Spa", 3)]
    rows += [(4, 2, "Gym", 4), (5, 128, "Bar", 5)]
    requests = create_df(
        spark, rows * 2, "seq int, service_id int, service_name string, price int"
    )
    source = {**open_tables(spark, inn), "services_requests": requests}
    statuses = ["primary_key", "not_null", "accepted", "primary_key", "domain"]
    result = ingest_price_lists(spark, source, str(tmp_path))
    assert_same_rows(result.select("seq", "status"), enumerate(statuses, start=1))
    services = Ledger(spark, inn, str(tmp_path))["services"]
    assert_same_rows(services, [(1, "Tea", Decimal("15.50")), (2, "Spa", 3)])
