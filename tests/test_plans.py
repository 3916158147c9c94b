"""Check query plans for predicate pushdown, column pruning and unnecessary large-table shuffles."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, explode, lit, sequence, when, xxhash64

from innledger.operators.conflicts import find_blocking_pairs
from innledger.operators.foreign_keys import cascade_key_changes
from innledger.operators.narrowing import prefilter_by_key, prefilter_stays
from innledger.plans.desk.listings import booking_details
from innledger.plans.quality.checks import check_foreign_keys, unreferenced_rows
from innledger.plans.reports.guests import customers_in_period, top_customers
from innledger.plans.reports.invoices import invoice
from innledger.plans.reports.ratings import rating_by_location
from innledger.plans.reports.revenue import revenue_by_origin, sales_summary
from innledger.plans.upkeep.database import load_database
from innledger.plans.upkeep.key_changes import delete_restrict, update_cascade
from innledger.schema import CUSTOMERS
from innledger.sources.catalog import Database
from innledger.sources.tables import open_tables
from innledger.sources.workspace import materialize
from tests.support import UNSCALABLE_PLAN_PATTERN, assert_same_rows, get_physical_plan


@pytest.fixture
def scans(spark, small, settings):
    """Return a function that extracts a job's pushed filters and scanned columns for each table."""
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    scan_pattern = re.compile(
        r"(\w+)\.parquet\].*PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>"
    )
    return lambda job: {
        table: (filters, re.findall(r"(\w+):", read_schema))
        for table, filters, read_schema in scan_pattern.findall(
            get_physical_plan(job(spark, small))
        )
    }


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT row_number() OVER (ORDER BY hash(id)) FROM range(99)",
        "SELECT * FROM range(9) a JOIN range(9) b ON a.id < b.id",
    ],
)
def test_plan_check_detects_unscalable_plans(spark, statement):
    assert UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(spark.sql(statement)))


def test_date_filters_are_pushed_down(scans):
    assert "LessThanOrEqual(payment_date" in scans(sales_summary)["payments"][0]
    assert (
        "LessThanOrEqual(reservation_date"
        in scans(customers_in_period)["reservations"][0]
    )


def test_invoice_pushes_down_customer_filter(scans):
    table_scans = scans(invoice)
    for table in ("customers", "reservations", "payments"):
        assert "EqualTo(customer_id,1)" in table_scans[table][0]


def test_reports_prune_unused_columns(scans):
    assert scans(top_customers)["payments"][1] == ["customer_id", "amount"]
    assert scans(rating_by_location)["reviews"][1] == [
        "review_id",
        "reservation_id",
        "rating",
    ]


def test_unreferenced_rows_scans_reservations_once_as_child_and_once_as_parent(
    spark, small, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(unreferenced_rows(spark, small))
    assert len(re.findall(r"FileScan.*reservations\.parquet", plan)) == 2


def test_bucketed_tables_are_joined_without_a_shuffle(spark, small, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    load_database(spark, small, name="bucketed", buckets=4)
    report = revenue_by_origin(spark, Database(spark, "bucketed"))
    assert "hashpartitioning(reservation_id" not in get_physical_plan(report)
    assert_same_rows(report, revenue_by_origin(spark, small))


def test_prefilter_by_key_uses_broadcast_or_falls_back_to_range_filter(
    spark, small, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    reservations = open_tables(spark, small)["reservations"]
    by_broadcast = prefilter_by_key(
        reservations, spark.range(10).toDF("reservation_id"), "reservation_id"
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(by_broadcast)
    assert_same_rows(by_broadcast, reservations.filter("reservation_id < 10"))
    by_range = prefilter_by_key(
        reservations, spark.range(999).toDF("reservation_id"), "reservation_id"
    )
    assert "Join" not in get_physical_plan(
        by_range
    ) and "GreaterThanOrEqual(reserv" in get_physical_plan(by_range)
    assert_same_rows(by_range, reservations.filter("reservation_id < 999"))


@pytest.mark.parametrize(
    "which", ["seq % 40 = 3", "checkin_date > checkout_date", "false"]
)
def test_prefilter_stays_reduces_rows_and_preserves_conflicts(
    spark, odd, settings, which
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    db = open_tables(spark, odd)
    requests = (
        db["reservation_requests"]
        .filter("year(checkin_date) = 2026")
        .filter(which)
        .distinct()
    )
    candidates = prefilter_stays(db["reservations"], requests)
    assert candidates.count() < db["reservations"].count()
    pair_dfs = (
        find_blocking_pairs(requests, existing)
        for existing in (candidates, db["reservations"])
    )
    assert_same_rows(*(df.select("new.seq", "held.reservation_id") for df in pair_dfs))


def test_invoice_partition_count_scales_with_payments_times_reservations(spark, small):
    db = open_tables(spark, small)
    payment_count, reservation_count = (
        db[t].filter("customer_id = 7").count() for t in ("payments", "reservations")
    )
    tiled = invoice(spark, small, customer_id=7, tile_rows=25)
    assert (
        tiled.rdd.getNumPartitions() >= payment_count * reservation_count / 25**2 > 16
    )
    assert_same_rows(tiled, invoice(spark, small, customer_id=7))


@pytest.mark.parametrize("job", [delete_restrict, update_cascade])
def test_key_change_validation_prefilters_tables_to_requested_keys(
    spark, small, monkeypatch, job
):
    plans, write_parquet = [], DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    job(spark, small)
    validation_plan = plans[1]
    table_scan_count = len(
        re.findall(r"FileScan(?!.*(change_kind|parent_table))", validation_plan)
    )
    assert (
        6
        <= table_scan_count
        == len(re.findall("BroadcastHashJoin.*LeftSemi", validation_plan))
    )


def rekeyed_reservations(spark, db):
    return cascade_key_changes(db, {CUSTOMERS: spark.range(9).select("id", "id")})[
        "reservations"
    ]


@pytest.mark.parametrize(
    "job", [booking_details, check_foreign_keys, rekeyed_reservations]
)
def test_hot_customer_key_uses_skew_join_without_session_tuning(
    spark, small, settings, job
):
    db = dict(open_tables(spark, small))
    copies = db["reservations"].withColumn("copy", explode(sequence(lit(0), lit(30))))
    skewed_key = when(col("copy") > 0, 7).otherwise(col("customer_id"))
    new_id = xxhash64("reservation_id", "copy")
    copies = copies.withColumns({"customer_id": skewed_key, "reservation_id": new_id})
    db["reservations"] = materialize(copies.drop("copy").repartition(8))
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    result = job(spark, db)
    result.collect()
    assert re.search(r"skew=true\) \[customer_id", get_physical_plan(result))
