"""Forecast daily check-ins per room type."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    when,
)

from innledger.functions.money import coalesce_zero
from innledger.sources.tables import Source, open_tables
from innledger.sources.workspace import materialize

# Both windows span whole weeks, so day-of-week effects average out.
_SEASON_RADIUS_DAYS = 10
_RECENT_DAYS = 28


def _compute_seasonal_level(
    days: DataFrame, history: DataFrame, start: Column, years: int
) -> DataFrame:
    """Compute ``level``, the mean daily arrivals around each ``arrival_day`` in previous years.

    Falls back to the weeks just before ``start`` when the history does not go back that far.
    """
    prior_year_day = add_months("arrival_day", col("years_back") * -12)
    is_seasonal = col("years_back") > 0
    window_days = when(
        is_seasonal,
        sequence(
            prior_year_day - _SEASON_RADIUS_DAYS, prior_year_day + _SEASON_RADIUS_DAYS
        ),
    ).otherwise(sequence(start - _RECENT_DAYS, start - 1))
    daily_totals = history.groupBy(col("arrival_day").alias("past_day")).agg(
        F.sum("count").alias("n")
    )
    history_start = history.agg(F.min("arrival_day")).scalar()
    arrivals = coalesce_zero("n")
    return (
        days.withColumn("years_back", explode(sequence(lit(0), lit(years))))
        .withColumn("past_day", explode(window_days))
        .filter((col("past_day") >= history_start) & (col("past_day") < start))
        .join(daily_totals, "past_day", "left")
        .groupBy("arrival_day")
        .agg(coalesce(avg(when(is_seasonal, arrivals)), avg(arrivals)).alias("level"))
    )


def _compute_shares(
    history: DataFrame, group_key: Column | str, output_column: str
) -> DataFrame:
    total_arrivals = history.agg(F.sum("count")).scalar()
    counts = history.groupBy(group_key).agg(F.sum("count").alias(output_column))
    return counts.withColumn(output_column, col(output_column) / total_arrivals)


def forecast_arrivals(
    spark: SparkSession,
    source: Source,
    first_day: str | date = "2025-11-01",
    last_day: str | date = "2025-12-31",
    season_years: int = 3,
    share_weeks: int = 52,
) -> DataFrame:
    """Forecast daily check-ins per room type, alongside the actual number booked.

    The forecast is the seasonal level scaled by the weekday and room type shares. All three are
    estimated from check-ins before ``first_day``: the level from the last ``season_years``, the
    shares from the last ``share_weeks``. The level and weekday share are pooled across room types,
    which keeps forecasts for rare types stable.
    """
    db = open_tables(spark, source)
    start, end = (lit(day).cast("date") for day in (first_day, last_day))
    daily_arrivals = materialize(
        db["reservations"]
        .filter(col("checkin_date") < (end + 1).cast("timestamp_ntz"))
        .join(db["rooms"], "room_id")
        .groupBy("room_type", col("checkin_date").cast("date").alias("arrival_day"))
        .count()
    )
    history = daily_arrivals.filter(col("arrival_day") < start)
    recent_history = history.filter(col("arrival_day") >= start - 7 * share_weeks)
    forecast_days = explode(sequence(start, end)).alias("arrival_day")
    levels = _compute_seasonal_level(
        spark.range(1).select(forecast_days), history, start, season_years
    )
    weekday = F.weekday("arrival_day").alias("weekday")
    forecast = col("level") * 7 * col("weekday_share") * col("type_share")
    return (
        db["rooms"]
        .select("room_type")
        .distinct()
        .select("room_type", forecast_days)
        .withColumn("weekday", weekday)
        .join(levels, "arrival_day", "left")
        .join(
            _compute_shares(recent_history, weekday, "weekday_share"), "weekday", "left"
        )
        .join(
            _compute_shares(recent_history, "room_type", "type_share"),
            "room_type",
            "left",
        )
        .join(daily_arrivals, ["room_type", "arrival_day"], "left")
        .select(
            "room_type",
            "arrival_day",
            coalesce_zero("count").alias("actual_arrivals"),
            coalesce_zero(forecast).alias("forecast"),
        )
    )
