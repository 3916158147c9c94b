"""Prefilter a large table so that looking up a small batch does not shuffle the whole table.

A left outer or anti join can broadcast only its right side, so checking a day's requests against
years of history would shuffle the history. A semi join in the opposite direction can broadcast the
batch's keys and keep only the few matching rows. The key range is also pushed down to the scan,
which helps even when the batch is too large to broadcast.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from innledger.functions.stays import Stay
from innledger.schema import Table
from innledger.sources.tables import Tables


def _is_broadcastable(df: DataFrame) -> bool:
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _get_literal_bounds(
    batch: DataFrame, low: Column | str, high: Column | str
) -> list[Column]:
    """Return the minimum ``low`` and maximum ``high`` as literals, so a scan can skip files."""
    bounds = batch.agg(F.min(low).alias("low"), F.max(high).alias("high"))
    bound_strings = bounds.select(
        col("low").cast("string"), col("high").cast("string")
    ).first()
    return [
        lit(value).cast(field.dataType)
        for value, field in zip(bound_strings, bounds.schema)
    ]


def prefilter_by_key(existing: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Keep existing rows whose ``key`` is in ``batch``. Other rows are dropped only when it is cheap."""
    if _is_broadcastable(existing):
        return existing
    keys = batch.select(key)
    in_range = existing.filter(col(key).between(*_get_literal_bounds(keys, key, key)))
    return (
        in_range.join(keys, key, "left_semi") if _is_broadcastable(keys) else in_range
    )


def prefilter_stays(booked: DataFrame, requests: DataFrame) -> DataFrame:
    """Return a superset of the booked stays that overlap the rooms and date range of ``requests``.

    Check-in and checkout may be reversed, so both are compared with each bound.
    """
    if _is_broadcastable(booked):
        return booked
    stay = Stay.of()
    range_start, range_end = _get_literal_bounds(requests, stay.earliest, stay.latest)
    meets_lower_bound = (stay.checkin >= range_start) | (stay.checkout >= range_start)
    meets_upper_bound = (stay.checkin <= range_end) | (stay.checkout <= range_end)
    return prefilter_by_key(
        booked.filter(meets_lower_bound & meets_upper_bound), requests, "room_id"
    )


def prefilter_parent_tables(
    db: Tables, batch: DataFrame, parents: Iterable[Table]
) -> Tables:
    """Return ``db`` with each of ``parents`` prefiltered by the keys that ``batch`` references."""
    return ChainMap(
        {p.name: prefilter_by_key(db[p.name], batch, p.key) for p in parents}, db
    )


def get_new_records(batch: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Deduplicate ``batch`` and drop rows whose ``key`` is already in ``existing``."""
    return batch.distinct().join(
        prefilter_by_key(existing.select(key), batch, key), key, "left_anti"
    )
