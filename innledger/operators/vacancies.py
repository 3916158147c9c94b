"""Find each room's vacant intervals and assign stays to them."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import partial
from heapq import heappop, heappush
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, explode, lit, pmod, xxhash64

from innledger.functions.stays import tick_bucket
from innledger.operators.intervals import covered, find_gaps
from innledger.operators.scans import fold_groups
from innledger.operators.skew import MAX_ROWS_PER_TASK
from innledger.sources.tables import union_all
from innledger.sources.workspace import materialize

ROOMS_PER_POOL = 256

_POOL_GROWTH_FACTOR = 16
# Sentinel tick value greater than any date.
_UNBOUNDED_TICK = 1 << 62


def find_vacancies(
    rooms: DataFrame, booked: DataFrame, task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return each maximal vacant interval as ticks ``lo`` and ``hi``, with the columns of ``rooms``.

    ``booked`` has ``room_id``, ``lo`` and ``hi``. A valid stay fits a room if and only if one of the
    room's vacancies covers it. Each room is vacant before its first stay and after its last.
    """
    sentinels = rooms.select(
        "room_id", explode(lit([-_UNBOUNDED_TICK, _UNBOUNDED_TICK])).alias("lo")
    )
    spans = sentinels.withColumn("hi", col("lo")).union(
        booked.select("room_id", "lo", "hi")
    )
    vacancies = find_gaps(spans, ["room_id"], tick_bucket(col("lo")), task_rows).select(
        "room_id", (col("gap_start") + 1).alias("lo"), (col("gap_end") - 1).alias("hi")
    )
    return vacancies.filter(col("lo") < col("hi")).join(rooms, "room_id")


def assign_stays_to_rooms(
    stays: DataFrame,
    key: str,
    rooms: DataFrame,
    booked: DataFrame,
    task_rows: int = MAX_ROWS_PER_TASK,
    rooms_per_pool: int = ROOMS_PER_POOL,
) -> DataFrame:
    """Assign valid stays to rooms of their ``room_type`` until no remaining stay fits.

    ``stays`` and ``booked`` are tick intervals (:func:`with_tick_intervals`). Returns ``key`` and
    ``room_id`` for each assigned stay. The algorithm is the same for any input size: each type's
    rooms and stays are hashed into pools of about ``rooms_per_pool`` rooms, and each pool is filled
    independently. Each later pass uses larger pools, keeping only the stays that still fit somewhere
    and the vacancies that could take them. ``task_rows`` does not affect the assignments.
    """
    rooms = rooms.select("room_id", "room_type")
    booked = booked.select("room_id", "lo", "hi")
    unassigned = stays.select("room_type", "lo", "hi", col(key).alias("label"))
    vacancies = materialize(
        find_vacancies(rooms, booked, task_rows).withColumnRenamed("room_id", "label")
    )
    room_counts = materialize(
        rooms.groupBy("room_type").agg(F.count("*").alias("rooms"))
    )
    max_room_count = room_counts.agg(F.max("rooms")).first()[0] or 0
    all_assignments = []
    for pool_size in (
        rooms_per_pool * _POOL_GROWTH_FACTOR**iteration for iteration in count()
    ):
        spans = vacancies.withColumn("is_stay", lit(False)).unionByName(
            unassigned.withColumn("is_stay", lit(True))
        )
        pool_id = pmod(
            xxhash64("label", lit(pool_size)), ceil(col("rooms") / pool_size)
        )
        pooled = spans.join(room_counts, "room_type").withColumn("pool", pool_id)
        assignments = materialize(_assign_within_pools(pooled))
        all_assignments.append(assignments)
        if pool_size >= max_room_count:
            return union_all(all_assignments).select(col("label").alias(key), "room_id")

        booked = booked.unionByName(assignments.drop("label"))
        affected = [
            df.join(assignments, "room_id", "left_semi") for df in (rooms, booked)
        ]
        recomputed = find_vacancies(*affected, task_rows)
        unchanged = vacancies.withColumnRenamed("label", "room_id").join(
            assignments, "room_id", "left_anti"
        )
        vacancies = unchanged.unionByName(recomputed).withColumnRenamed(
            "room_id", "label"
        )
        unassigned, vacancies = _prune_unmatched(
            unassigned.join(assignments, "label", "left_anti"), vacancies
        )


def _prune_unmatched(
    unassigned: DataFrame, vacancies: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stays covered by a vacancy and the vacancies that cover a stay."""
    filter_covered = partial(covered, keys=["room_type"], block=tick_bucket(col("lo")))

    def negate_bounds(spans: DataFrame) -> DataFrame:
        """Negate both bounds, which turns "covers" into "is covered by"."""
        return spans.withColumns({"lo": -col("lo"), "hi": -col("hi")})

    # Unassigned stays tend to be long, so filtering on length alone prunes most vacancies.
    length = col("hi") - col("lo")
    vacancies = materialize(
        vacancies.filter(length >= unassigned.agg(F.min(length)).scalar())
    )
    unassigned = materialize(filter_covered(vacancies, unassigned))
    return unassigned, materialize(
        negate_bounds(
            filter_covered(negate_bounds(unassigned), negate_bounds(vacancies))
        )
    )


def _assign_within_pools(spans: DataFrame) -> DataFrame:
    return fold_groups(
        spans,
        ["room_type", "pool"],
        ["lo", "is_stay", "hi", "label"],
        _assign_best_fit,
        "label bigint, room_id bigint, lo bigint, hi bigint",
    )


def _assign_best_fit(spans: Iterator[tuple]) -> Iterator[tuple]:
    """Assign each stay, in start order, to the covering vacancy that ends earliest."""
    active_vacancies: list[tuple] = []
    pending_vacancies: list[tuple] = []
    for lo, is_stay, hi, label in spans:
        del active_vacancies[: bisect_left(active_vacancies, (lo,))]
        if not is_stay:
            insort(active_vacancies, (hi, label))
            continue
        while pending_vacancies and pending_vacancies[0][0] <= lo:
            insort(active_vacancies, heappop(pending_vacancies)[1:])
        best_fit_idx = bisect_left(active_vacancies, (hi,))
        if best_fit_idx < len(active_vacancies):
            vacancy_end, room_id = active_vacancies.pop(best_fit_idx)
            heappush(pending_vacancies, (hi + 1, vacancy_end, room_id))
            yield label, room_id, lo, hi
