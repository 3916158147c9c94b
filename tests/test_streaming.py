"""Tests for streaming failures, restarts, and late or duplicate records."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema
from innledger.plans.ingest.ledger import Ledger
from innledger.schema import (
    PAYMENTS,
    RESERVATION_EDITS,
    RESERVATION_REQUESTS,
    RESERVATIONS,
)
from innledger.sources import files
from innledger.sources.journal import Journal
from innledger.sources.tables import open_tables
from innledger.streaming.dashboards import leaderboard_table, start_top_customers
from innledger.streaming.history import (
    read_reservation_history,
    reservations_as_of,
    start_reservation_history,
)
from innledger.streaming.ingest import start_ingest
from innledger.streaming.runner import read_landing_stream
from innledger.streaming.sessions import session_table, start_booking_sessions
from tests import one_by_one
from tests.support import assert_same_rows, read_hotel, collect_tuples


class StreamHarness:
    """Write batches to a landing directory and restart a streaming query to process each one."""

    def __init__(self, spark, landing_dir, table, start):
        self.spark = spark
        self.folder = landing_dir
        self.table = table
        self.start = start

    def deliver(self, rows):
        batch_dir = self.folder / str(len(list(self.folder.iterdir())))
        batch_dir.mkdir()
        arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(self.table.struct))
        pq.write_table(arrow_table, batch_dir / "rows.parquet")
        self.run()

    def run(self):
        stream_df = read_landing_stream(self.spark, str(self.folder), self.table)
        self.start(stream_df, availableNow=True).awaitTermination()


def test_batch_replay_after_crash_is_idempotent(spark, odd, tmp_path):
    hotel = read_hotel(odd)
    ledger = Ledger(spark, odd)
    requests = one_by_one.deduplicate_and_sort(hotel["reservation_requests"])
    start = partial(start_ingest, ledger=ledger, table=RESERVATIONS)
    harness = StreamHarness(spark, tmp_path, RESERVATION_REQUESTS, start)

    def commit_then_crash(batch_id, tables):
        Journal.commit(ledger.journal, batch_id, tables)
        raise OSError("lost before Spark recorded the batch")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ledger.journal, "commit", commit_then_crash)
        harness.deliver(requests[:300])
    harness.deliver(requests[200:])

    expected = list(one_by_one.ingest_reservations(hotel))
    results_df = ledger.verdicts(RESERVATIONS)
    columns = ["seq", "status", "reservation_id", "sqlstate", "message"]
    assert_same_rows(results_df.select(columns), expected)
    accepted_count = sum(row[1] == "accepted" for row in expected)
    assert_same_rows(ledger["log"].select("log_id"), zip(range(1, accepted_count + 1)))


def test_each_batch_lists_journal_directory_once(spark, odd, tmp_path, monkeypatch):
    ledger = Ledger(spark, odd)
    calls = []
    list_children = files.children
    monkeypatch.setattr(
        files, "children", lambda *args: calls.append(args) or list_children(*args)
    )
    start = partial(start_ingest, ledger=ledger, table=RESERVATIONS)
    harness = StreamHarness(spark, tmp_path, RESERVATION_REQUESTS, start)
    for request in read_hotel(odd)["reservation_requests"][:3]:
        harness.deliver([request])
    assert len(calls) == 3


def test_late_attempts_rewrite_only_adjacent_sessions(spark, tmp_path):
    journal = Journal(spark)
    base_time = datetime(2026, 1, 1)
    start = partial(start_booking_sessions, journal=journal)
    harness = StreamHarness(spark, tmp_path, RESERVATION_REQUESTS, start)

    def make_attempts(minute_offsets):
        timestamps = {n: base_time + timedelta(minutes=n) for n in minute_offsets}
        return [
            dict(seq=n, customer_id=7, reservation_date=ts)
            for n, ts in timestamps.items()
        ]

    harness.deliver(make_attempts(range(0, 100_000, 1000)))
    harness.deliver(make_attempts([10, 99_010]))
    changes_df = spark.read.parquet(
        f"{journal.commits()[-1]}/booking_sessions_changes.parquet"
    )
    assert changes_df.count() == 2 and session_table(journal).read().count() == 100


def test_late_attempt_merges_two_sessions(spark, tmp_path):
    journal = Journal(spark)
    noon = datetime(2026, 1, 1, 12)
    start = partial(start_booking_sessions, journal=journal)
    harness = StreamHarness(spark, tmp_path, RESERVATION_REQUESTS, start)

    def make_attempt(minute_offset, room_id):
        ts = noon + timedelta(minutes=minute_offset)
        return {
            "seq": minute_offset,
            "customer_id": 1,
            "reservation_date": ts,
            "room_id": room_id,
        }

    harness.deliver(
        [
            make_attempt(0, 1),
            make_attempt(20, 2),
            make_attempt(80, 1),
            make_attempt(200, None),
        ]
    )
    assert session_table(journal).read().count() == 3
    harness.deliver([make_attempt(50, 2), make_attempt(0, 1)])
    merged_end = noon + timedelta(minutes=80)
    last_ts = noon + timedelta(minutes=200)
    assert_same_rows(
        session_table(journal).read(),
        [(1, noon, merged_end, 4, 2), (1, last_ts, last_ts, 1, 0)],
    )


def test_refund_promotes_runner_up_to_top_customer(spark, odd, tmp_path):
    journal = Journal(spark)
    start = partial(
        start_top_customers, db=open_tables(spark, odd), journal=journal, n=1
    )
    harness = StreamHarness(spark, tmp_path, PAYMENTS, start)

    def ingest_and_get_leaders(*payments):
        paid_at = datetime(2026, 1, 9)
        harness.deliver(
            [
                dict(customer_id=n, amount=Decimal(a), payment_date=paid_at)
                for n, a in payments
            ]
        )
        leaderboard_df = leaderboard_table(journal).read()
        return collect_tuples(
            leaderboard_df.select("payment_month", "customer_id", "total_amount")
        )

    assert ingest_and_get_leaders((0, 50), (1, 80), (999_999, 500)) == [
        (date(2026, 1, 1), 1, 80)
    ]
    assert ingest_and_get_leaders((1, -40)) == [(date(2026, 1, 1), 0, 50)]


def test_late_edit_removes_redundant_later_versions(spark, odd, tmp_path):
    db = open_tables(spark, odd)
    journal = Journal(spark)
    start = partial(start_reservation_history, db=db, journal=journal)
    harness = StreamHarness(spark, tmp_path, RESERVATION_EDITS, start)

    def make_edit(day, **values):
        return dict(
            seq=day, received_at=datetime(2026, 1, day), reservation_id=1, **values
        )

    harness.deliver(
        [make_edit(5, number_of_stay=44), make_edit(6, reservation_location="Annex")]
    )
    harness.deliver([make_edit(2, number_of_stay=44, reservation_location="Annex")])
    history_df = read_reservation_history(db, journal).where("reservation_id = 1")
    expected = [(0, None, datetime(2026, 1, 2)), (1, 2, None)]
    assert_same_rows(history_df.select("version", "seq", "valid_to"), expected)
    before_df, after_df = (
        reservations_as_of(history_df, day) for day in ("2026-01-01", "2026-01-02")
    )
    assert_same_rows(before_df, db["reservations"].where("reservation_id = 1"))
    assert after_df.first().number_of_stay == 44
