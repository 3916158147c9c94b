"""Exact sums and averages. Amounts use decimal types, so totals do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from innledger.schema import MONEY_TOTAL


def cast_to_total_type(amount: Column) -> Column:
    """Cast ``amount`` to the decimal type used for reported totals."""
    return amount.cast(MONEY_TOTAL.simpleString())


def total(amount: Column | str) -> Column:
    """Aggregate function: return the exact sum of ``amount``, or null if there are no rows."""
    return cast_to_total_type(F.sum(amount))


def coalesce_zero(value: Column | str) -> Column:
    """Replace a null count or sum with zero."""
    return coalesce(value, lit(0))


def money_per(amount: Column, periods: Column) -> Column:
    """Return ``amount / periods`` rounded HALF_UP to cents; null if ``periods`` is 0."""
    return cast_to_total_type(F.round(try_divide(amount, periods), 2))


def mean_rating(points: Column, ratings: Column) -> Column:
    """Return ``points / ratings`` rounded HALF_UP to four decimals; null if ``ratings`` is 0."""
    return F.round(try_divide(points.cast("decimal(20,0)"), ratings), 4).cast(
        "decimal(14,4)"
    )
