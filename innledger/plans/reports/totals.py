"""Per-key payment and rating aggregates.

Reports pre-aggregate before joining to avoid skew: a hot customer or reservation key is reduced
to a single row before the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from innledger.functions.money import total


def aggregate_payments(payments: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``payment_count``, ``total_amount``, ``first_payment`` and ``last_payment`` per key."""
    return payments.groupBy(*keys).agg(
        count("*").alias("payment_count"),
        total("amount").alias("total_amount"),
        F.min("payment_date").alias("first_payment"),
        F.max("payment_date").alias("last_payment"),
    )


def payment_rollup() -> list[Column]:
    """Return aggregate expressions that roll up the output of :func:`aggregate_payments`."""
    return [
        F.sum("payment_count").alias("payment_count"),
        total("total_amount").alias("total_amount"),
        F.min("first_payment").alias("first_payment"),
        F.max("last_payment").alias("last_payment"),
    ]


def aggregate_ratings(reviews: DataFrame, key: str) -> DataFrame:
    """Compute ``rating_count`` and ``rating_points`` per key from deduplicated reviews."""
    distinct_ratings = reviews.select("review_id", key, "rating").dropna().distinct()
    return distinct_ratings.groupBy(key).agg(
        count("*").alias("rating_count"), F.sum("rating").alias("rating_points")
    )


def rating_rollup() -> list[Column]:
    """Return aggregate expressions that roll up the output of :func:`aggregate_ratings`."""
    return [F.sum(name).alias(name) for name in ("rating_count", "rating_points")]
