"""Tests that compare sketch-based estimates with exact results."""

from collections import Counter, defaultdict

import pytest

from innledger.plans.reports.estimates import (
    approx_amount_quantiles,
    approx_frequent_keys,
    approx_guests_by_month,
)
from tests.support import read_table, collect_tuples, run_sql


@pytest.fixture(params=["large", "odd", "empty"])
def folder(request, data_dir):
    """Return a dataset path. Sketches reach capacity on the large one and are exact on the rest."""
    is_large = request.param == "large"
    return (
        str(data_dir / "sf0.1") if is_large else request.getfixturevalue(request.param)
    )


def test_distinct_guest_estimates_are_within_five_percent(spark, folder):
    _, bookings = run_sql(
        folder,
        """SELECT 12 * year(reservation_date) + month(reservation_date), room_type, customer_id
           FROM reservations JOIN rooms USING (room_id)""",
    )
    guests = defaultdict(list)
    for month, room_type, guest in bookings:
        guests[month, room_type].append(guest)
    rows = collect_tuples(approx_guests_by_month(spark, folder))
    assert len(rows) == len(guests)
    for (
        month_start,
        room_type,
        reservation_count,
        monthly_estimate,
        rolling_year_estimate,
    ) in rows:
        month = 12 * month_start.year + month_start.month
        rolling_year_guests = {
            guest for lag in range(12) for guest in guests[month - lag, room_type]
        }
        assert reservation_count == len(guests[month, room_type])
        assert monthly_estimate == pytest.approx(
            len(set(guests[month, room_type])), rel=0.05
        )
        assert rolling_year_estimate == pytest.approx(
            len(rolling_year_guests), rel=0.05
        )


def test_quantiles_are_input_values_within_half_percent_rank_error(spark, folder):
    groups = defaultdict(list)
    for payment in read_table(folder, "payments"):
        groups[payment["payment_date"].year, payment["paymenttype_id"]].append(
            payment["amount"]
        )
    rows = collect_tuples(approx_amount_quantiles(spark, folder))
    assert len(rows) == len(groups)
    for year, payment_type, count, *estimates in rows:
        amounts = groups[year, payment_type]
        assert count == len(amounts) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts)
                <= (quantile + 0.005) * count + 1
            )
            assert (
                sum(amount <= estimate for amount in amounts)
                >= (quantile - 0.005) * count - 1
            )


def test_finds_all_frequent_keys_and_excludes_rare_keys(spark, folder):
    requests = read_table(folder, "reservation_requests")
    rows = collect_tuples(approx_frequent_keys(spark, folder))
    for column in ("customer_id", "room_id"):
        counts = Counter(row[column] for row in requests if row[column] is not None)
        total = counts.total()
        frequent_keys = {key: stats for name, key, *stats in rows if name == column}
        assert {key for key, count in counts.items() if count >= 0.01 * total} <= set(
            frequent_keys
        )
        for key, (estimate, total_rows) in frequent_keys.items():
            assert total_rows == total and counts[key] >= 0.005 * total
            assert abs(estimate - counts[key]) <= 0.005 * total
