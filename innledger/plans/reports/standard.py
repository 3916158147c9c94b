"""Standard reports published after every load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innledger.plans.reports.guests import customers_in_period, top_customers
from innledger.plans.reports.ratings import rating_by_location
from innledger.plans.reports.revenue import revenue_by_origin, sales_summary
from innledger.sources.tables import Source

STANDARD_REPORTS = (
    customers_in_period,
    top_customers,
    sales_summary,
    revenue_by_origin,
    rating_by_location,
)


def standard_reports(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    """Build the five standard reports with default parameters, keyed by report name."""
    return {report.__name__: report(spark, source) for report in STANDARD_REPORTS}
