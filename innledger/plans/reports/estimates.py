"""Approximate aggregates from mergeable sketches: a single pass that shuffles only fixed-size state."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    year,
)

from innledger.functions.dates import month_index, month_start
from innledger.schema import MONEY
from innledger.sources.tables import Source, open_tables, union_all

# 2^14 HyperLogLog registers keep the standard error of distinct counts below 1%.
_HLL_BITS = 14
# A quantile's rank error is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 2_000


def approx_guests_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct bookers per room type, by month and over a trailing 12-month window."""
    db = open_tables(spark, source)
    month = month_index(col("booking_month"))
    trailing_year_window = (
        Window.partitionBy("room_type").orderBy(month).rangeBetween(-11, 0)
    )
    year_sketch = hll_union_agg("guests").over(trailing_year_window)
    return (
        db["reservations"]
        .join(db["rooms"], "room_id")
        .groupBy(
            month_start(col("reservation_date")).alias("booking_month"), "room_type"
        )
        .agg(
            count("*").alias("reservation_count"),
            hll_sketch_agg("customer_id", _HLL_BITS).alias("guests"),
        )
        .select(
            "booking_month",
            "room_type",
            "reservation_count",
            hll_sketch_estimate("guests").alias("month_guests"),
            hll_sketch_estimate(year_sketch).alias("trailing_year_guests"),
        )
    )


def approx_amount_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 payment amounts per year and payment type."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "amount", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        open_tables(spark, source)["payments"]
        .groupBy(year("payment_date").alias("payment_year"), "paymenttype_id")
        .agg(
            count("*").alias("payment_count"),
            *[estimates[i].cast(MONEY).alias(name) for i, name in enumerate(quantiles)],
        )
    )


def approx_frequent_keys(
    spark: SparkSession, source: Source, share: float = 0.01
) -> DataFrame:
    """Find the customers and rooms that account for at least ``share`` of raw booking requests.

    Keys with less than half that share are never reported. The cutoff lies midway between these
    two bounds, and the sketch is sized to keep its error well within the margin on either side.
    """
    requests = open_tables(spark, source)["reservation_requests"]

    def find_frequent_keys(column: str) -> DataFrame:
        top_k = expr(f"approx_top_k({column}, {ceil(2 / share)}, {ceil(100 / share)})")
        return (
            requests.dropna(subset=[column])
            .agg(top_k.alias("top"), count("*").alias("total_rows"))
            .select(
                lit(column).alias("column_name"),
                inline("top").alias("key_value", "estimated_rows"),
                "total_rows",
            )
            .filter(col("estimated_rows") >= col("total_rows") * (0.75 * share))
        )

    return union_all(map(find_frequent_keys, ("customer_id", "room_id")))
