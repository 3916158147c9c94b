"""Test the models against simple baselines on held-out data, and on edge cases."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from innledger.plans.models.arrivals import forecast_arrivals
from innledger.plans.models.comment_ratings import predict_review_rating
from innledger.plans.models.offers import recommend_services
from innledger.plans.models.segments import segment_customers
from innledger.plans.models.unpaid import predict_unpaid
from innledger.sources.tables import open_tables
from tests.one_by_one import deduplicate_and_sort
from tests.support import assert_same_rows, read_table, collect_tuples, run_sql

CUTOFF = datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def medium(data_dir):
    return str(data_dir / "sf0.01")


def test_predicted_ratings_beat_mean_baseline(spark, medium):
    rated = [
        row for row in read_table(medium, "reviews") if row["rating"] in range(1, 6)
    ]
    train_mean = np.mean([row["rating"] for row in rated if row["review_id"] % 5])
    held_out = (
        predict_review_rating(spark, medium).where("rating between 1 and 5").toPandas()
    )
    mae = (held_out.predicted_rating - held_out.rating).abs().mean()
    assert mae < 0.6 * (held_out.rating - train_mean).abs().mean()


def test_all_non_training_reviews_are_scored_from_comment_text_only(spark, hotel):
    comments = {
        row["review_id"]: row["comments"].lower()
        for row in deduplicate_and_sort(read_table(hotel, "reviews"), "review_id")
        if row["comments"] is not None
        and (row["rating"] not in range(1, 6) or row["review_id"] % 5 == 0)
    }
    predictions = collect_tuples(predict_review_rating(spark, hotel))
    assert sorted(row[0] for row in predictions) == list(comments)
    assert all(1 <= row[2] <= 5 for row in predictions)
    assert len({(comments[row[0]], row[2]) for row in predictions}) == len(
        set(comments.values())
    )


def test_unpaid_risk_meets_auc_threshold_and_is_calibrated(spark, medium):
    scored = predict_unpaid(spark, medium).toPandas()
    unpaid_count = scored.unpaid.sum()
    paid_count = (~scored.unpaid).sum()
    area_under_roc = (
        scored.risk.rank()[scored.unpaid].mean() - (unpaid_count + 1) / 2
    ) / paid_count
    assert area_under_roc > 0.69
    assert scored.risk.mean() == pytest.approx(scored.unpaid.mean(), abs=0.03)


def test_unpaid_risk_ignores_payments_of_scored_reservations(spark, hotel):
    db = dict(open_tables(spark, hotel))
    reservations = read_table(hotel, "reservations")
    scored_ids = [
        row["reservation_id"]
        for row in reservations
        if row["reservation_date"] >= CUTOFF
    ]
    risks = dict(collect_tuples(predict_unpaid(spark, db).drop("unpaid")))
    assert sorted(risks) == sorted(scored_ids) and all(
        0 <= risk <= 1 for risk in risks.values()
    )

    db["payments"] = db["payments"].where(~col("reservation_id").isin(scored_ids))
    assert dict(
        collect_tuples(predict_unpaid(spark, db).drop("unpaid"))
    ) == pytest.approx(risks, abs=1e-5)


def test_forecast_beats_prior_year_mean_baseline(spark, data_dir):
    large_dir = str(data_dir / "sf0.1")
    _, daily_means = run_sql(
        large_dir,
        """SELECT room_type, count(*) / 365 FROM reservations JOIN rooms USING (room_id)
           WHERE checkin_date >= '2024-11-01' AND checkin_date < '2025-11-01' GROUP BY ALL""",
    )
    predictions = forecast_arrivals(spark, large_dir).toPandas()
    baseline_mae = (
        (predictions.room_type.map(dict(daily_means)) - predictions.actual_arrivals)
        .abs()
        .mean()
    )
    assert (
        predictions.forecast - predictions.actual_arrivals
    ).abs().mean() < 0.6 * baseline_mae


def test_forecast_covers_every_day_and_ignores_checkins_after_cutoff(spark, hotel):
    db = dict(open_tables(spark, hotel))
    room_types = {
        room["room_id"]: room["room_type"] for room in read_table(hotel, "rooms")
    }
    stays = read_table(hotel, "reservations")
    arrivals = Counter(
        (room_types.get(stay["room_id"]), stay["checkin_date"].date()) for stay in stays
    )
    days = [date(2025, 11, 1) + timedelta(n) for n in range(61)]
    grid = [(room_type, day) for room_type in set(room_types.values()) for day in days]
    rows = collect_tuples(forecast_arrivals(spark, db))
    assert_same_rows([row[:3] for row in rows], [(*key, arrivals[key]) for key in grid])
    assert all(0 <= row[3] < np.inf for row in rows)

    db["reservations"] = db["reservations"].where("checkin_date < '2025-11-01'")
    history_only_forecast = forecast_arrivals(spark, db).drop("actual_arrivals")
    assert_same_rows(history_only_forecast, [(*row[:2], row[3]) for row in rows])


def services_by_guest(source_dir):
    """Return the known services each known customer booked before and after the cutoff."""
    _, rows = run_sql(
        source_dir,
        """SELECT customer_id, service_id, reservation_date
           FROM reservations JOIN customers USING (customer_id) JOIN services USING (service_id)""",
    )
    before, after = defaultdict(set), defaultdict(set)
    for customer, service, booked_at in rows:
        (before if booked_at < CUTOFF else after)[customer].add(service)
    return before, after


def offers_by_guest(spark, source_dir):
    recommendations = defaultdict(list)
    for customer, rank, service in sorted(
        collect_tuples(recommend_services(spark, source_dir))
    ):
        recommendations[customer].append(service)
        assert rank == len(recommendations[customer])
    return recommendations


# Only about 300 customers in the medium sample can be scored, too few to measure a margin.
@pytest.mark.parametrize(("sample", "margin"), [("sf0.01", 1.0), ("sf0.1", 1.3)])
def test_recommendations_beat_popularity_baseline(spark, data_dir, sample, margin):
    history, held_out = services_by_guest(data_dir / sample)
    recommendations = offers_by_guest(spark, data_dir / sample)
    customer_counts = Counter(
        service for booked in history.values() for service in booked
    )
    popular = sorted(
        customer_counts, key=lambda service: (-customer_counts[service], service)
    )
    hits = sum(
        bool(held_out[customer] & set(recommendations[customer]))
        for customer in history
    )
    baseline_hits = sum(
        bool(
            held_out[customer].intersection(
                [service for service in popular if service not in booked][:3]
            )
        )
        for customer, booked in history.items()
    )
    assert hits > margin * baseline_hits


def test_each_customer_is_recommended_three_new_services_or_all_remaining(spark, hotel):
    history, _ = services_by_guest(hotel)
    catalogue = {row["service_id"] for row in read_table(hotel, "services")}
    recommendations = offers_by_guest(spark, hotel)
    assert set(recommendations) <= set(history)
    for customer, booked in history.items():
        assert len(set(recommendations[customer]) & (catalogue - booked)) == len(
            recommendations[customer]
        )
        assert len(recommendations[customer]) == min(3, len(catalogue - booked))


def test_segments_are_compact_and_ordered_by_spend(spark, medium):
    customers = segment_customers(spark, medium).toPandas()
    features = customers[["recency_days", "reservation_count", "paid_amount"]].astype(
        float
    )
    log_features = np.log1p(features.clip(lower=0))
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled.groupby(customers.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.paid_amount.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == customers.segment).mean() > 0.97
    assert (
        distances[range(len(customers)), customers.segment].sum()
        < 0.33 * (scaled**2).to_numpy().sum()
    )


def test_customers_with_reservations_are_segmented_with_correct_rfm_features(
    spark, hotel
):
    _, expected = run_sql(
        hotel,
        """SELECT customer_id,
               (SELECT max(reservation_date) FROM reservations)::DATE - max(reservation_date)::DATE,
               count(*),
               (SELECT coalesce(sum(amount), 0) FROM payments p WHERE p.customer_id = r.customer_id)
           FROM reservations r SEMI JOIN customers USING (customer_id) GROUP BY customer_id""",
    )
    rows = collect_tuples(segment_customers(spark, hotel))
    assert_same_rows([row[:4] for row in rows], expected)
    assert {row[4] for row in rows} <= set(range(5))


def test_segmentation_handles_single_customer(spark, odd):
    db = dict(open_tables(spark, odd))
    db["customers"] = db["customers"].where("customer_id = 1")
    assert collect_tuples(
        segment_customers(spark, db).select("customer_id", "segment")
    ) == [(1, 0)]
