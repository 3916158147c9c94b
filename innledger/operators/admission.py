"""First-come, first-served admission: reject requests that conflict with an earlier *accepted* one.

Rejected requests block nothing, so a join alone cannot compute the result: if A overlaps B and B
overlaps C, the order A, B, C accepts A and C. Each room's queue is therefore swept sequentially,
with rooms processed in parallel. Two cases can require additional passes:

* A queue is too large for one task. Its head is swept, then a distributed join removes the later
  requests blocked by the newly accepted ones. That is nearly all of them as the calendar fills up.
  The rest fall between accepted stays, and each such period becomes a separate queue.
* An atomic statement spans several rooms. No single room can accept it, so the requests that
  depend on it stay pending until the decisions from all of its rooms are aggregated.

A *turn* identifies one request or statement by its processing order. A *claim* is one of the stays
it requests.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lead, lit, xxhash64

from innledger.functions.dates import day_bucket, timestamp_literal
from innledger.functions.stays import Stay
from innledger.operators.components import (
    connected_components,
    build_edges_by_shared_value,
)
from innledger.operators.conflicts import ROOM_KEYS, count_conflicts
from innledger.operators.intervals import with_chain_start
from innledger.operators.numbering import number_rows_per_group
from innledger.operators.scans import fold_groups
from innledger.operators.skew import (
    MAX_ROWS_PER_TASK,
    dispatch_by_group_size,
    join_aggregate,
    get_max_group_size,
)
from innledger.sources.tables import union_all
from innledger.sources.workspace import materialize, release, scratch_scope

_STAY_COLUMNS = ["room_id", "checkin_date", "checkout_date"]


def find_rejected_requests(
    requests: DataFrame, order: str, task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return the unique key ``order`` of each rejected request, assuming rooms start empty."""
    claims = requests.select(
        col(order).alias("turn"), lit(1).alias("size"), *_STAY_COLUMNS
    )
    process_long_queues = partial(_find_rejected_in_long_queues, task_rows=task_rows)
    rejected = dispatch_by_group_size(
        claims,
        ROOM_KEYS,
        task_rows,
        _find_rejected_in_short_queues,
        process_long_queues,
    )
    return rejected.toDF(order)


def _find_rejected_in_long_queues(claims: DataFrame, task_rows: int) -> DataFrame:
    """Return the rejected turns, deduplicating identical stays before resolving them.

    Identical stays conflict with each other and share blockers, so only the first can be accepted.
    """
    deduplicated = claims.groupBy("size", *_STAY_COLUMNS).agg(
        F.min("turn").alias("turn")
    )
    accepted = _resolve_claims(materialize(deduplicated), task_rows)
    return claims.select("turn").join(accepted, "turn", "left_anti")


def _find_rejected_in_short_queues(claims: DataFrame) -> DataFrame:
    """Return the rejected turns, sweeping only claims that overlap or touch another.

    The other claims are accepted without leaving the JVM.
    """
    stay = Stay.of()
    window = Window.partitionBy("room_id").orderBy(stay.earliest, "turn")
    max_prev_end = F.max(stay.latest).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = (stay.earliest <= max_prev_end) | (
        lead(stay.earliest).over(window) <= stay.latest
    )
    candidates = claims.withColumn("touches", overlaps).filter("touches")
    return (
        _sweep(candidates.withColumn("queue", col("room_id")))
        .filter("blocked")
        .select("turn")
    )


def find_accepted_statements(
    rows: DataFrame, order: str, task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return the ``order`` values of atomically accepted statements, assuming rooms start empty.

    A row must not conflict with an earlier row of the same statement.
    """
    claims = rows.select(col(order).alias("turn"), *_STAY_COLUMNS)
    sizes = claims.groupBy("turn").agg(count("*").alias("size"))
    return _resolve_claims(
        materialize(join_aggregate(claims, sizes, ["turn"])), task_rows
    ).toDF(order)


def find_key_conflict_statements(
    rows: DataFrame, order: str, key: str, task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return the ``order`` values of statements that reuse a ``key`` from an earlier accepted one.

    Keys must be unique within a statement. Each key is modelled as a room that all of its claims
    request at the same instant. Only keys with multiple claims can affect the result.
    """
    statement_keys = rows.select(order, col(key).alias("room_id")).dropna()
    duplicate_keys = statement_keys.groupBy("room_id").count().filter(col("count") > 1)
    epoch = timestamp_literal("1970-01-01")
    claims = materialize(
        join_aggregate(statement_keys, duplicate_keys, ["room_id"], "left_semi")
    ).withColumns({"checkin_date": epoch, "checkout_date": epoch})
    accepted = find_accepted_statements(claims, order, task_rows)
    return claims.select(order).distinct().join(accepted, order, "left_anti")


def _resolve_claims(claims: DataFrame, task_rows: int) -> DataFrame:
    """Return the accepted turns. Each pass resolves at least the earliest pending turn.

    A pass keeps only its accepted turns and pending claims on disk, and releases its input claims.
    """
    accepted_dfs = [claims.sparkSession.range(0).toDF("turn")]
    prev_pending_count = None
    while True:
        pending_count, max_queue_size, spans_queues = _compute_claim_stats(claims)
        if not pending_count:
            return union_all(accepted_dfs)

        with scratch_scope(claims.sparkSession) as keep:
            is_later_pass = prev_pending_count is not None
            should_regroup = (
                is_later_pass
                and min(pending_count, prev_pending_count - pending_count) <= task_rows
            )
            if should_regroup and spans_queues:
                # Cross-room dependency chains resolve one link per pass. Once few claims remain
                # or few are resolved per pass, one queue per connected component converges faster.
                queued = materialize(_assign_queues_by_component(claims, task_rows))
                max_queue_size, spans_queues = (
                    get_max_group_size(queued, ["queue"]),
                    False,
                )
            elif is_later_pass and max_queue_size > task_rows:
                queued = materialize(_assign_queues_by_period(claims, task_rows))
                max_queue_size = get_max_group_size(queued, ["queue"])
            else:
                queued = claims.withColumn("queue", col("room_id"))

            if max_queue_size > task_rows:
                sweep_heads = partial(_sweep_queue_heads, task_rows=task_rows)
                decisions = dispatch_by_group_size(
                    queued, ["queue"], task_rows, small=_sweep, large=sweep_heads
                )
            elif spans_queues:
                decisions = _sweep(queued)
            else:
                unblocked = _sweep(queued).filter(~col("blocked"))
                return union_all([*accepted_dfs, keep(unblocked.select("turn"))])
            accepted, pending = map(
                keep, _apply_decisions(claims, decisions, task_rows)
            )

        release(claims)
        accepted_dfs.append(accepted)
        claims = pending
        prev_pending_count = pending_count


def _compute_claim_stats(claims: DataFrame) -> Row:
    """Return the claim count, the maximum per room, and whether any turn has multiple claims."""
    room_stats = claims.groupBy("room_id").agg(
        count("*").alias("n"), F.max("size").alias("size")
    )
    return room_stats.agg(F.sum("n"), F.max("n"), F.max("size") > 1).first()


def _assign_queues_by_period(claims: DataFrame, task_rows: int) -> DataFrame:
    """Assign one queue per chain of overlapping or touching stays, as chains are independent.

    Hash collisions are harmless: the colliding chains just share a queue.
    """
    intervals = claims.withColumns({"lo": Stay.of().earliest, "hi": Stay.of().latest})
    chained = with_chain_start(
        intervals, ROOM_KEYS, day_bucket(col("lo")), "period", True, task_rows
    )
    return chained.select(*claims.columns, xxhash64("room_id", "period").alias("queue"))


def _assign_queues_by_component(claims: DataFrame, task_rows: int) -> DataFrame:
    """Merge periods connected by statements into one queue, so no turn spans multiple queues."""
    queued = materialize(_assign_queues_by_period(claims, task_rows))
    components = connected_components(
        build_edges_by_shared_value(queued, "queue", ["turn"]), task_rows
    )
    joined = queued.join(
        components.select(col("node").alias("queue"), "component"), "queue", "left"
    )
    return joined.select(*claims.columns, coalesce("component", "queue").alias("queue"))


def _apply_decisions(
    claims: DataFrame, decisions: DataFrame, task_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Aggregate a sweep's decisions and return ``(accepted turns, pending claims)``."""
    totals = decisions.groupBy("turn").agg(
        (F.sum("cleared") == F.max("size")).alias("won"), F.max("blocked").alias("lost")
    )
    evaluated = join_aggregate(claims, totals, ["turn"], "left").fillna(
        False, ["won", "lost"]
    )
    evaluated = materialize(evaluated.filter(~col("lost")).drop("lost"))
    accepted = evaluated.filter("won")
    pending = evaluated.filter(~col("won")).drop("won")
    conflicts = count_conflicts(
        pending, accepted, by="turn", label="turn", task_rows=task_rows
    )
    rejected = conflicts.filter(col("first_conflict") < col("turn"))
    still_pending = join_aggregate(pending, rejected, ["turn"], "left_anti")
    return accepted.select("turn").distinct(), still_pending


def _sweep(claims: DataFrame) -> DataFrame:
    """Return, per queue and turn, the conflict-free claim count and whether any is blocked."""
    stay = Stay.of()
    return fold_groups(
        claims.withColumns({"first": stay.first_tick, "last": stay.last_tick}),
        ["queue"],
        ["turn", "size", "room_id", "first", "last"],
        _evaluate_queue,
        "turn bigint, size bigint, cleared bigint, blocked boolean",
    )


def _sweep_queue_heads(claims: DataFrame, task_rows: int) -> DataFrame:
    """Sweep the first ``task_rows`` claims of each queue and leave the rest pending.

    A queue's first turn cannot be blocked, so all of its claims are cleared, even beyond the limit.
    """
    numbered = number_rows_per_group(
        claims, ["queue"], ["turn", *_STAY_COLUMNS], "place"
    )
    in_head = col("place") <= task_rows
    first_turns = numbered.filter(col("place") == 1).select("queue", "turn")
    overflow = numbered.filter(~in_head).join(
        first_turns, ["queue", "turn"], "left_semi"
    )
    return _sweep(numbered.filter(in_head)).unionByName(
        overflow.select(
            "turn", "size", lit(1).alias("cleared"), lit(False).alias("blocked")
        )
    )


def _evaluate_queue(claims: Iterator[tuple]) -> Iterator[tuple]:
    """Evaluate one queue's turns in order. Turns that it cannot decide alone stay pending."""
    confirmed = defaultdict(_RoomCalendar)
    tentative = defaultdict(_RoomCalendar)
    for (turn, size), rows in groupby(claims, key=itemgetter(0, 1)):
        stays = [row[2:] for row in rows]
        if any(confirmed[room].blocks(first, last) for room, first, last in stays):
            yield turn, size, 0, True
            continue
        must_wait = any(
            tentative[room].blocks(first, last) for room, first, last in stays
        )
        calendars = tentative if must_wait or len(stays) < size else confirmed
        for room, first, last in stays:
            calendars[room].hold(first, last)
        yield turn, size, 0 if must_wait else len(stays), False


class _RoomCalendar:
    """One room's held stays as tick intervals. See :attr:`Stay.first_tick` for conflict rules."""

    def __init__(self) -> None:
        self.proper = _IntervalSet()
        self.improper = _IntervalSet()

    def hold(self, first: int, last: int) -> None:
        if first <= last:
            self.proper.add(first, last)
        else:
            self.improper.add(last, first)

    def blocks(self, first: int, last: int) -> bool:
        if self.improper.covers(last, first):
            return True
        if first <= last:
            return self.proper.covers(last, first)
        return self.proper.covers(first, first) or self.proper.covers(last, last)


class _IntervalSet:
    """A set that drops intervals contained in another, so both starts and ends stay sorted."""

    def __init__(self) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []

    def covers(self, lo: int, hi: int) -> bool:
        """Return whether any interval has ``start <= lo`` and ``end >= hi``."""
        index = bisect_right(self.starts, lo)
        return index > 0 and self.ends[index - 1] >= hi

    def add(self, lo: int, hi: int) -> None:
        if not self.covers(lo, hi):
            first = bisect_left(self.starts, lo)
            contained = slice(first, bisect_right(self.ends, hi, first))
            self.starts[contained], self.ends[contained] = [lo], [hi]
