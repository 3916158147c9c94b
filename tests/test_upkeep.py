"""Tests for the output tables of the maintenance and repair jobs."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from innledger.plans.ingest.ledger import Ledger
from innledger.plans.reports.invoices import invoice, invoice_by_reservation
from innledger.plans.reports.standard import standard_reports
from innledger.plans.rooms.availability import relocate_double_bookings
from innledger.plans.upkeep.customer_totals import CustomerTotals
from innledger.plans.upkeep.database import (
    append_table,
    attach_database,
    export_payments,
    load_database,
    rebuild_and_report,
)
from innledger.plans.upkeep.duplicates import merge_duplicate_customers
from innledger.plans.upkeep.edits import EDITED_RESERVATIONS, reservation_change_log
from innledger.plans.upkeep.key_changes import (
    delete_restrict,
    replay_key_changes,
    update_cascade,
)
from innledger.schema import CHILD_TABLES, PARENT_TABLES, TABLES, get_parent_tables
from innledger.sources import files
from innledger.sources.journal import read_published_tables
from innledger.sources.tables import open_tables
from tests.one_by_one import BookingState, deduplicate_and_sort
from tests.support import (
    ONE_ROOM,
    assert_same_rows,
    read_hotel,
    read_table,
    collect_tuples,
    write_hotel,
)


@pytest.fixture
def stored(odd):
    """Return the rows of the `odd` dataset, indexed by table name and primary key."""
    return BookingState(read_hotel(odd), []).by_id


def assert_written(spark, output_dir, tables, expected):
    published_tables = read_published_tables(spark, str(output_dir))
    for name in (table.name for table in tables):
        assert_same_rows(
            published_tables[name],
            [tuple(row.values()) for row in expected[name].values()],
        )


def test_delete_restrict_removes_only_unreferenced_rows(spark, odd, stored, tmp_path):
    outcomes = collect_tuples(delete_restrict(spark, odd, str(tmp_path)))
    deleted_keys = {row[:2] for row in outcomes if row[2] == "deleted"}
    referenced_keys = {
        (parent.name, row[parent.key])
        for child in CHILD_TABLES
        for parent in get_parent_tables(child)
        for row in stored[child.name].values()
    }
    assert deleted_keys and not deleted_keys & referenced_keys
    for table, key in deleted_keys:
        del stored[table][key]
    assert_written(spark, tmp_path, PARENT_TABLES, stored)
    blocked_df = read_published_tables(spark, str(tmp_path))["blocked_deletes"]
    assert_same_rows(blocked_df, [row for row in outcomes if row[2] == "blocked"])


def test_update_cascade_applies_exactly_the_reported_changes(
    spark, odd, stored, tmp_path
):
    changes = collect_tuples(update_cascade(spark, odd, str(tmp_path)))
    assert len({change[0] for change in changes}) == 8
    for table, key, column, old_value, new_value in changes:
        assert stored[table][key][column] == old_value
        stored[table][key][column] = new_value
    assert_written(spark, tmp_path, {*PARENT_TABLES, *CHILD_TABLES}, stored)
    rejection_reasons = {
        row.refusal
        for row in read_published_tables(spark, str(tmp_path))[
            "refused_rekeys"
        ].collect()
    }
    assert rejection_reasons == {"old_key_missing", "new_key_taken", "superseded"}


@pytest.mark.parametrize("job", [replay_key_changes, merge_duplicate_customers])
def test_customer_id_changes_cascade_to_child_rows(spark, odd, stored, tmp_path, job):
    id_mapping = {
        row[0]: row[1] for row in collect_tuples(job(spark, odd, str(tmp_path)))
    }
    assert id_mapping
    if job is merge_duplicate_customers:
        stored["customers"] = {
            key: row
            for key, row in stored["customers"].items()
            if key not in id_mapping
        }
    tables = [TABLES["customers"], *CHILD_TABLES]
    for row in (row for table in tables for row in stored[table.name].values()):
        row["customer_id"] = id_mapping.get(row["customer_id"], row["customer_id"])
    assert_written(spark, tmp_path, tables, stored)


def test_relocation_resolves_double_bookings_when_rooms_are_available(spark, hotel):
    tables = read_hotel(hotel)
    room_types = {room["room_id"]: room["room_type"] for room in tables["rooms"]}
    state, displaced = BookingState(tables, []), {}
    for stay in deduplicate_and_sort(tables["reservations"], "reservation_id"):
        if (
            stay["room_id"] in room_types
            and stay["checkin_date"] < stay["checkout_date"]
        ):
            if state.blockers(stay):
                displaced[stay["reservation_id"]] = stay
            else:
                state.hold([stay])

    moves = collect_tuples(relocate_double_bookings(spark, hotel))
    expected = [
        (reservation_id, stay["room_id"]) for reservation_id, stay in displaced.items()
    ]
    assert_same_rows([move[:2] for move in moves], expected)
    for reservation_id, old_room, new_room in sorted(
        moves, key=lambda move: move[2] is None
    ):
        same_type_rooms = [
            room for room in room_types if room_types[room] == room_types[old_room]
        ]
        candidates = {
            room: displaced[reservation_id] | {"room_id": room}
            for room in same_type_rooms
        }
        if new_room is None:
            assert all(map(state.blockers, candidates.values()))
        else:
            assert not state.blockers(candidates[new_room])
            state.hold([candidates[new_room]])


def test_export_replaces_previous_dump(spark, odd, small, tmp_path):
    (tmp_path / "notes.txt").write_text("not a dump")
    export_payments(spark, small, str(tmp_path))
    exported_df = export_payments(spark, odd, str(tmp_path))
    assert_same_rows(exported_df, open_tables(spark, odd)["payments"])
    assert (
        len(list(tmp_path.glob("*/payments.parquet"))) == 1
        and (tmp_path / "notes.txt").exists()
    )


def test_export_supersedes_external_dump_without_deleting_it(spark, odd, tmp_path):
    external_dump_dir = tmp_path / "0000000007.dump.elsewhere"
    write_hotel(external_dump_dir, {})
    (external_dump_dir / "_COMMITTED").touch()
    exported_df = export_payments(spark, odd, str(tmp_path))
    assert_same_rows(
        read_published_tables(spark, str(tmp_path))["payments"], exported_df
    )
    assert external_dump_dir.exists()


def test_reloading_database_keeps_single_copy(spark, odd, tmp_path):
    for _ in range(2):
        load_database(spark, odd, str(tmp_path / "with space"), name="loaded_twice")
    assert len(list((tmp_path / "with space").iterdir())) == 1


def test_attached_database_is_read_only(spark, odd, tmp_path):
    open_tables(spark, odd)["payments"].write.parquet(
        str(tmp_path / "payments.parquet")
    )
    attach_database(spark, str(tmp_path), name="attached")
    with pytest.raises(AnalysisException, match="view"):
        append_table(spark, odd, name="attached")
    assert len(read_table(tmp_path, "payments")) == len(read_table(odd, "payments"))


@pytest.mark.parametrize(
    "job",
    [delete_restrict, update_cascade, replay_key_changes, merge_duplicate_customers],
)
def test_failed_job_publishes_nothing_and_can_be_retried(spark, odd, tmp_path, job):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "touch", lambda *_: 1 / 0)
        job(spark, odd, str(tmp_path))
    assert list(tmp_path.iterdir()) and not read_published_tables(spark, str(tmp_path))
    job(spark, odd, str(tmp_path))
    assert not read_published_tables(spark, str(tmp_path))["customers"].isEmpty()


def test_change_log_replay_reproduces_edited_reservations(spark, odd, stored, tmp_path):
    changes = sorted(collect_tuples(reservation_change_log(spark, odd, str(tmp_path))))
    for _, _, key, column, old_value, new_value, _ in changes:
        assert str(stored["reservations"][key][column]) == old_value
        stored["reservations"][key][column] = new_value
    edited = collect_tuples(
        read_published_tables(spark, str(tmp_path))[EDITED_RESERVATIONS]
    )
    replayed = [row.values() for row in stored["reservations"].values()]
    assert_same_rows(
        *([tuple(map(str, row)) for row in rows] for rows in (edited, replayed))
    )
    log_df = Ledger(spark, odd, str(tmp_path), history=True)["log"]
    assert_same_rows(
        log_df.select("log_id"), zip([*stored["stored_log"], *(c[0] for c in changes)])
    )


def test_customer_totals_ignore_duplicate_payment_batch(spark, odd, tmp_path):
    for _ in range(2):
        totals = CustomerTotals(spark, str(tmp_path))
        totals.add("only", open_tables(spark, odd)["payments"])
    assert sum(row[1] for row in collect_tuples(totals.read())) == len(
        read_table(odd, "payments")
    )


@pytest.fixture(scope="module")
def guesthouse(tmp_path_factory):
    """Write four synthetic customers and five paid, reviewed stays, few enough to check by hand."""
    customers = [("Ana", "Perú"), ("Ben", "PERU "), ("Ana", "Chile"), ("Cleo", "Fiji")]
    # Customer ID, reservation date, location, nights and rating.
    stays = [
        (1, datetime(2023, 1, 1), "Bay", 1, 5),
        (1, datetime(2024, 6, 1), "Hill", 2, 2),
        (2, datetime(2025, 1, 1), "bay", 3, 4),
        (3, datetime(2025, 1, 1, 0, 0, 1), "Bay", 4, 4),
        (4, datetime(2025, 10, 31, 8), "Hill", 3, 3),
    ]
    tables = {
        "customers": [
            dict(customer_id=n, first_name=name, last_name="T", origin=origin)
            | dict(email="", phone_number="", date_of_birth=date(1990, 1, 1))
            for n, (name, origin) in enumerate(customers, 1)
        ],
        **ONE_ROOM,
    }
    fact_rows = [
        dict.fromkeys(["reservation_id", "payment_id", "review_id"], 10 * n)
        | dict.fromkeys(
            ["room_id", "service_id", "reservation_item_id", "paymenttype_id"], 1
        )
        | dict(
            customer_id=customer_id,
            reservation_date=booked_at,
            reservation_location=location,
        )
        | dict(
            number_of_stay=nights,
            checkin_date=datetime(2026, n, 1),
            rating=rating,
            comments="",
        )
        | dict(checkout_date=datetime(2026, n, 1) + timedelta(nights))
        | dict(payment_date=datetime(2000, 1, 1), amount=Decimal(0))
        for n, (customer_id, booked_at, location, nights, rating) in enumerate(stays, 1)
    ]
    tables |= {table.name: fact_rows for table in CHILD_TABLES}
    return write_hotel(tmp_path_factory.mktemp("guesthouse"), tables)


def test_rebuild_publishes_expected_reports(spark, guesthouse, tmp_path):
    rebuild_and_report(spark, guesthouse, str(tmp_path), name="guesthouse")
    [output_dir] = tmp_path.iterdir()

    def read_report(name):
        return [tuple(row.values()) for row in read_table(output_dir / "reports", name)]

    assert sorted(read_report("customers_in_period")) == [("Ana", "T")] * 2 + [
        ("Ben", "T")
    ]
    assert read_report("top_customers") == [
        ("Ana", "T", 400),
        ("Ana", "T", 300),
        ("Ben", "T", 300),
    ]
    averages = Decimal("333.33"), Decimal("41.67")
    assert read_report("sales_summary") == [("01/2023 - 10/2025", 4, 3, *averages)]
    assert read_report("revenue_by_origin") == [
        ("PERU ", 3, 600),
        ("Chile", 1, 400),
        ("Fiji", 1, 300),
    ]
    assert read_report("rating_by_location") == [
        ("Bay", Decimal("4.3333")),
        ("Hill", Decimal("2.5")),
    ]
    for name, recomputed_df in standard_reports(spark, output_dir).items():
        assert_same_rows(recomputed_df, read_report(name))
    view_df = spark.table("guesthouse.Invoice_Head_Total").select(
        "NumberOfStay", "TotalAmount"
    )
    assert_same_rows(view_df, [(1, 100), (1, 200), (2, 100), (2, 200)])


def test_invoice_view_joins_on_customer_and_invoice_lines_on_reservation(
    spark, guesthouse
):
    assert invoice(spark, guesthouse, customer_id=1).count() == 4
    assert invoice(spark, guesthouse, customer_id=99).count() == 0
    assert invoice_by_reservation(spark, guesthouse, customer_id=1).count() == 2
