"""Detect conflicts between requested stays and held (already booked) stays.

Inputs must have ``checkin_date``, ``checkout_date`` and the key columns (``room_id`` by default).
Dates may be null in requests but not in held stays. For cold (non-skewed) rooms, each request is
joined to the few stays in its date bucket. Hot rooms use a sort-based path that generates no pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
)

from innledger.functions.dates import day_bucket
from innledger.functions.stays import Stay, with_tick_intervals, tick_bucket
from innledger.operators.covering import count_covering
from innledger.operators.intervals import covered
from innledger.operators.numbering import number_rows
from innledger.operators.skew import (
    MAX_ROWS_PER_TASK,
    dispatch_by_group_size,
    find_hot_keys,
    split_by_keys,
)

ROOM_KEYS = ("room_id",)
# A room with more held stays than this is treated as a hot key.
HOT_ROOM_THRESHOLD = 1_000
# Sized so that most stays fit in one bucket and a cold room has few stays per bucket.
_DAYS_PER_BUCKET = 16
# Day buckets wrap modulo this many slots, capping the row explosion for a stay ending in year 9999.
_DAY_SLOTS = 128
# Check-in and check-out events per bucket when enumerating pairs for a hot room.
_EVENTS_PER_BUCKET = 128


def find_blocked_requests(
    requests: DataFrame, held: DataFrame, by: str, crowd: int = HOT_ROOM_THRESHOLD
) -> DataFrame:
    """Return the distinct ``by`` values of requests that conflict with a held stay."""

    def find_covered(
        intervals: DataFrame, probes: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        return covered(intervals, probes, keys, tick_bucket(col("lo")))

    return (
        _find_conflicts(requests, held, by, lit(0), ROOM_KEYS, crowd, find_covered)
        .select(by)
        .distinct()
    )


def count_conflicts(
    requests: DataFrame,
    held: DataFrame,
    by: str,
    label: str,
    keys: Sequence[str] = ROOM_KEYS,
    task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Return one row per ``by`` value whose requests conflict with a held stay.

    ``conflict_count`` is the number of conflicting held stays and ``first_conflict`` is their
    minimum ``label`` value.
    """
    count_covers = partial(count_covering, task_rows=task_rows)
    hot_threshold = min(HOT_ROOM_THRESHOLD, task_rows)
    conflicts = _find_conflicts(
        requests, held, by, col(label), keys, hot_threshold, count_covers
    )
    return conflicts.groupBy(by).agg(
        F.sum(col("covers") * col("sign")).alias("conflict_count"),
        F.min("first_label").alias("first_conflict"),
    )


def _find_conflicts(
    requests: DataFrame,
    held: DataFrame,
    by: str,
    label: Column,
    keys: Sequence[str],
    crowd: int,
    match_probes: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Return one row per conflict for cold rooms, plus the ``match_probes`` output for hot rooms.

    A room is hot if it has more than ``crowd`` held stays.
    """
    requests = requests.select(by, *keys, *Stay.of())
    held = held.select(label.alias("label"), *keys, *Stay.of())
    hot_keys = find_hot_keys(held, keys, crowd)
    if hot_keys is None:
        return _find_conflicts_by_bucket(requests, held, by, keys)
    hot_requests, cold_requests = split_by_keys(requests, hot_keys)
    hot_held, cold_held = split_by_keys(held, hot_keys)
    intervals = with_tick_intervals(hot_held).withColumn("proper", Stay.of().is_proper)
    matches = match_probes(
        intervals, _build_probes(hot_requests, [by, *keys]), [*keys, "proper"]
    )
    pairs = _find_conflicts_by_bucket(cold_requests, cold_held, by, keys)
    return pairs.unionByName(matches, allowMissingColumns=True)


def _with_day_buckets(stays: DataFrame) -> DataFrame:
    stay = Stay.of()
    first, last = (
        day_bucket(time, _DAYS_PER_BUCKET) for time in (stay.earliest, stay.latest)
    )
    return stays.withColumns(
        {"first_block": first, "last_block": last, "slots": lit(_DAY_SLOTS)}
    )


def _explode_slots(stays: DataFrame) -> DataFrame:
    """Explode each stay into one row per ``slot`` that its buckets map to."""
    last_bucket = least("last_block", col("first_block") + col("slots") - 1)
    exploded = stays.withColumn("slot", explode(sequence("first_block", last_bucket)))
    return exploded.withColumn("slot", pmod("slot", "slots"))


def _join_by_bucket(
    requests: DataFrame, held: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join conflicting stays on key and slot, keeping each pair only in its first shared bucket."""
    condition = [
        *[col(f"new.{key}") == col(f"held.{key}") for key in (*keys, "slot")],
        col("new.slot")
        == pmod(greatest("new.first_block", "held.first_block"), _DAY_SLOTS),
        Stay.of("new").conflicts_with(Stay.of("held")),
    ]
    requests, held = (
        _explode_slots(_with_day_buckets(side)) for side in (requests, held)
    )
    return requests.alias("new").join(held.alias("held"), condition)


def _find_conflicts_by_bucket(
    requests: DataFrame, held: DataFrame, by: str, keys: Sequence[str]
) -> DataFrame:
    count_cols = [lit(1).alias("covers"), lit(1).alias("sign")]
    pairs = _join_by_bucket(requests, held, keys)
    return pairs.select(
        f"new.{by}", *count_cols, col("held.label").alias("first_label")
    )


def _build_probes(requests: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Express the availability rule as tick coverage probes. See :attr:`Stay.first_tick`."""
    stay = Stay.of()

    def build_probe(proper: bool, lo: str, hi: str, sign: int = 1) -> Column:
        fields = {
            "proper": lit(proper),
            "lo": col(lo),
            "hi": col(hi),
            "sign": lit(sign),
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    improper_probe = build_probe(False, "last", "first")
    overlap_probes = array(improper_probe, build_probe(True, "last", "first"))
    # Inclusion-exclusion: a proper stay covering both ticks is counted twice, so subtract it once.
    endpoint_probes = array(
        improper_probe,
        build_probe(True, "first", "first"),
        build_probe(True, "last", "last"),
        build_probe(True, "last", "first", sign=-1),
    )
    probes = when(stay.is_proper, overlap_probes).otherwise(endpoint_probes)
    with_ticks = requests.withColumns(
        {"first": stay.first_tick, "last": stay.last_tick}
    )
    return with_ticks.select(*columns, inline(probes)).dropna()


def find_blocking_pairs(
    requests: DataFrame, held: DataFrame, crowd: int = HOT_ROOM_THRESHOLD
) -> DataFrame:
    """Pair each distinct request (struct ``new``) with each distinct stay (``held``) blocking it.

    When two stays overlap, one starts within the other. Hot rooms use a range join on start time in
    each direction, so the work scales with the output size and is distributed across tasks.
    """

    def join_cold_rooms(requests: DataFrame, held: DataFrame) -> DataFrame:
        sides = {"new": requests.columns, "held": held.columns}
        structs = [
            struct(*[f"{s}.{c}" for c in cols]).alias(s) for s, cols in sides.items()
        ]
        return _join_by_bucket(requests, held, ROOM_KEYS).select(structs)

    hot_keys = find_hot_keys(held, ROOM_KEYS, crowd)
    if hot_keys is None:
        return join_cold_rooms(requests, held)
    dated_requests = requests.filter(Stay.of().earliest.isNotNull())
    hot_requests, cold_requests = split_by_keys(dated_requests, hot_keys)
    hot_held, cold_held = split_by_keys(held, hot_keys)
    new, existing = Stay.of("new"), Stay.of("held")
    later_requests = _range_join_on_start(hot_requests, hot_held).toDF("new", "held")
    later_held = _range_join_on_start(hot_held, hot_requests).toDF("held", "new")
    candidates = later_requests.unionByName(
        later_held.filter(new.earliest < existing.earliest)
    )
    hot_pairs = candidates.filter(new.conflicts_with(existing))
    return join_cold_rooms(cold_requests, cold_held).unionByName(hot_pairs)


def _range_join_on_start(inner: DataFrame, outer: DataFrame) -> DataFrame:
    """Return struct pairs where the ``inner`` stay starts within a same-room ``outer`` stay.

    Inner starts are numbered in time order. Each outer stay then covers a range of those row
    numbers and is joined only to the buckets in that range.
    """
    stay = Stay.of()
    row = struct("*").alias("row")
    is_start = col("kind") == 1
    starts = inner.select(
        "room_id", row, lit(1).alias("kind"), stay.earliest.alias("time")
    )
    endpoints = explode(create_map(lit(0), stay.earliest, lit(2), stay.latest))
    bounds = outer.select("room_id", row, endpoints.alias("kind", "time"))
    events = starts.withColumnRenamed("row", "inner").unionByName(
        bounds.withColumnRenamed("row", "outer"), allowMissingColumns=True
    )
    numbered = number_rows(
        events, ["room_id", "time", "kind", "inner", "outer"], "place"
    )
    numbered_starts = number_rows(
        numbered.filter(is_start).select("inner", "place"), ["place"], "number"
    )
    numbered_bounds = number_rows(
        numbered.filter(~is_start).select("outer", "place"), ["place"], "edge"
    )
    starts_before = col("place") - col("edge")
    ranges = numbered_bounds.groupBy("outer").agg(
        (F.min(starts_before) + 1).alias("first"), F.max(starts_before).alias("last")
    )
    inner_bucket, first, last = (
        floor(col(n) / _EVENTS_PER_BUCKET) for n in ("number", "first", "last")
    )
    buckets = ranges.filter("first <= last").withColumn(
        "block", explode(sequence(first, last))
    )
    condition = [
        inner_bucket == col("block"),
        col("number").between(col("first"), col("last")),
    ]
    return numbered_starts.join(buckets, condition).select("inner", "outer")


def find_conflicting_pairs(
    stays: DataFrame, order: str, crowd: int = HOT_ROOM_THRESHOLD
) -> DataFrame:
    """Pair each stay (struct ``new``) with each blocking stay (``held``) earlier in ``order``.

    When two stays overlap, one starts within the other, so starts are joined to the buckets that
    each stay spans. Hot rooms are bucketed by a fixed number of check-in and check-out events
    instead of by date. A stay contains every start in the buckets it fully spans, so the work
    scales with the output size and is distributed across tasks even if all stays are identical.
    """
    stays = stays.select(order, "room_id", *Stay.of())
    add_event_buckets = partial(_with_event_buckets, order=order)
    bucketed = dispatch_by_group_size(
        stays, ROOM_KEYS, crowd, small=_with_day_buckets, large=add_event_buckets
    )
    inner, outer = Stay.of("inner"), Stay.of("outer")
    inner_id = col(f"inner.{order}")
    outer_id = col(f"outer.{order}")
    # Break ties on start time by treating the new stay as the inner one.
    inner_is_new = (inner_id > outer_id) & (outer.earliest <= inner.earliest)
    outer_is_new = (inner_id < outer_id) & (outer.earliest < inner.earliest)
    condition = [
        col("inner.room_id") == col("outer.room_id"),
        pmod("inner.first_block", "inner.slots") == col("outer.slot"),
        (inner_is_new & inner.conflicts_with(outer))
        | (outer_is_new & outer.conflicts_with(inner)),
    ]
    pairs = bucketed.alias("inner").join(
        _explode_slots(bucketed).alias("outer"), condition
    )
    structs = [
        struct(*[f"{side}.{name}" for name in stays.columns])
        for side in ("inner", "outer")
    ]
    return pairs.select(greatest(*structs).alias("new"), least(*structs).alias("held"))


def _with_event_buckets(stays: DataFrame, order: str) -> DataFrame:
    """Assign equal-frequency buckets of check-in and check-out events, with one slot per bucket."""
    stay = Stay.of()
    endpoints = posexplode(array(stay.earliest, stay.latest))
    events = stays.select("*", endpoints.alias("ends", "time"))
    numbered = number_rows(events, ["room_id", "time", "ends", order], "place")
    bucket = floor(col("place") / _EVENTS_PER_BUCKET)
    return numbered.groupBy(stays.columns).agg(
        F.min(bucket).alias("first_block"),
        F.max(bucket).alias("last_block"),
        lit(1 << 62).alias("slots"),
    )
