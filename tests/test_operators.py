"""Test the operators against brute force. A small ``task_rows`` forces the skew-handling paths."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    spark_partition_id,
    when,
    xxhash64,
)

from innledger.functions.stays import with_tick_intervals
from innledger.operators import admission
from innledger.operators.admission import (
    find_rejected_requests,
    find_key_conflict_statements,
    find_accepted_statements,
)
from innledger.operators.components import connected_components
from innledger.operators.conflicts import (
    find_blocked_requests,
    find_blocking_pairs,
    find_conflicting_pairs,
    count_conflicts,
)
from innledger.operators.covering import count_covering
from innledger.operators.edits import apply_edits, build_version_history
from innledger.operators.intervals import find_gaps, with_chain_start
from innledger.operators.key_replay import replay_changes
from innledger.operators.numbering import (
    fill_missing_keys,
    number_rows,
    number_rows_per_group,
)
from innledger.operators.scans import with_exclusive_running_aggregate
from innledger.operators.skew import MAX_ROWS_PER_TASK, join_aggregate, repeat_rows
from innledger.operators.vacancies import ROOMS_PER_POOL, assign_stays_to_rooms
from innledger.sources.workspace import new_scratch_folder, scratch_scope
from tests.one_by_one import has_conflict, trace_key_changes
from tests.support import assert_same_rows, create_df, get_physical_plan, collect_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")

STAY_SCHEMA = (
    "id bigint, room_id bigint, checkin_date timestamp_ntz, checkout_date timestamp_ntz"
)
OPEN_ENDED_STAYS = [
    (9001, 2, datetime(2024, 4, 20), datetime.max),
    (9002, 2, datetime(7000, 1, 1), datetime(7000, 1, 2)),
    (9003, 1, datetime.max, datetime(2024, 4, 25)),
    (9004, 3, datetime.min, datetime(2024, 3, 3)),
]


def day(offset):
    return datetime(2024, 3, 1, 12) + timedelta(days=offset)


def generate_random_stays(seed, count, days=60, nights=(1, 2, 3, 5, 20, 0, -1, -6)):
    """Generate stays across five rooms, skewed so that about half are in room 1."""
    rng = random.Random(seed)
    starts = [rng.randrange(days) for _ in range(count)]
    return [
        (
            n,
            rng.choice([1, 1, 1, 1, 2, 3, 4, 5]),
            day(start),
            day(start + rng.choice(nights)),
        )
        for n, start in enumerate(starts)
    ]


def find_conflicting_stays(stay, others):
    return [
        other
        for other in others
        if other[1] == stay[1] and has_conflict(*stay[2:], *other[2:])
    ]


def expected_admitted_groups(requests):
    groups = defaultdict(list)
    for request in requests:
        groups[request[0]].append(request)
    accepted = []
    for group_id, stays in sorted(groups.items()):
        if not any(find_conflicting_stays(stay, accepted) for stay in stays):
            accepted += stays
            yield (group_id,)


def test_row_numbers_are_contiguous_across_partitions(spark):
    values = random.Random(1).sample(range(-(10**12), 10**12), 500)
    df = create_df(
        spark, [(value, value % 3) for value in values], "value bigint, kind bigint"
    )
    sorted_values = sorted(values)
    numbered = number_rows(df, ["value"], "n").select("n", "value")
    assert_same_rows(numbered, enumerate(sorted_values, start=1))

    by_kind = [
        enumerate([v for v in sorted_values if v % 3 == kind], start=1)
        for kind in range(3)
    ]
    ranked = number_rows_per_group(df, ["kind"], ["value"], "n").select("n", "value")
    assert_same_rows(ranked, [pair for group in by_kind for pair in group])


@pytest.mark.parametrize(
    ("stored", "supplied", "first"),
    [([], None, 1), ([-9], -7, -6), ([5], 2, 6), ([5], 40, 41)],
)
def test_generated_keys_start_above_existing_and_supplied_keys(
    spark, stored, supplied, first
):
    requests = [(1, None), (3, None)] + ([(2, supplied)] if supplied else [])
    existing = create_df(spark, zip(stored), "id bigint")
    filled = fill_missing_keys(
        create_df(spark, requests, "seq bigint, id bigint"), existing, "id"
    )
    assert_same_rows(filled, [(1, first), (3, first + 1), *requests[2:]])


def test_running_sums_carry_across_blocks(spark):
    rng = random.Random(2)
    rows = [
        (k, position, rng.randrange(-5, 9))
        for k in (1, 2)
        for position in rng.sample(range(200), 40)
    ]
    df = create_df(spark, rows, "key bigint, at bigint, value bigint")
    block = floor(col("at") / 9)
    result = with_exclusive_running_aggregate(
        df, ["key"], "at", F.sum, "value", "before", block
    )

    def sum_preceding(key, position):
        preceding = [value for k, t, value in rows if k == key and t < position]
        return sum(preceding) if preceding else None

    assert_same_rows(result, [(*row, sum_preceding(*row[:2])) for row in rows])


@pytest.mark.parametrize("task_rows", [MAX_ROWS_PER_TASK, 10])
@pytest.mark.parametrize("touching_links", [True, False])
def test_interval_chains_and_gaps_match_with_and_without_blocks(
    spark, task_rows, touching_links
):
    rng = random.Random(14)
    starts = [(rng.randrange(2), rng.randrange(-100, 100)) for _ in range(150)]
    intervals = sorted(
        (key, lo, lo + rng.choice([1, 1, 1, 2, 3, 3, 25])) for key, lo in starts
    )
    expected_chains = []
    expected_gaps = []
    chain = None
    for key, lo, hi in intervals:
        if chain and chain["key"] == key and lo > chain["end"]:
            expected_gaps.append((key, chain["end"], lo))
        if not chain or chain["key"] != key or lo >= chain["end"] + touching_links:
            chain = {"key": key, "start": lo, "end": hi}
        chain["end"] = max(chain["end"], hi)
        expected_chains.append((key, lo, hi, chain["start"]))

    df = create_df(spark, intervals, "key bigint, lo bigint, hi bigint")
    inputs = df, ["key"], floor(col("lo") / 7)
    assert_same_rows(
        with_chain_start(*inputs, "start", touching_links, task_rows), expected_chains
    )
    assert_same_rows(find_gaps(*inputs, task_rows), expected_gaps)


def test_large_repeat_count_is_split_across_partitions(spark):
    counts = {"none": 0, "one": 1, "full": 10, "just over": 11, "hot": 995}
    repeated = repeat_rows(
        create_df(spark, counts.items(), "name string, n bigint"), "n", task_rows=10
    )
    assert_same_rows(repeated, zip(Counter(counts).elements()))
    assert (
        repeated.filter("name = 'hot'").select(spark_partition_id()).distinct().count()
        > 1
    )


def test_join_aggregate_uses_skew_join_for_hot_key(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    key = when(col("id") % 20 > 0, 7).otherwise(col("id")).alias("key")
    df = spark.range(100_000).select(key, xxhash64("id").alias("value"))
    joined = join_aggregate(
        df, df.groupBy("key").agg(F.min("value").alias("least")), ["key"]
    )
    result = joined.groupBy("key").agg(count_if(col("value") == col("least")))
    assert {row[1] for row in result.collect()} == {1}
    assert "skew=true" in get_physical_plan(result)


@pytest.mark.parametrize("task_rows", [MAX_ROWS_PER_TASK, 60])
def test_covering_intervals_are_counted(spark, task_rows):
    rng = random.Random(3)

    def random_interval():
        return rng.choice("aaaab"), rng.randrange(-20, 20), rng.randrange(-20, 20)

    intervals = [
        (*random_interval(), rng.randrange(-(2**62), 2**62)) for _ in range(700)
    ]
    probes = [random_interval() for _ in range(400)] + [("no spans", 0, 0)]
    counts = count_covering(
        create_df(spark, intervals, "key string, lo bigint, hi bigint, label bigint"),
        create_df(spark, probes, "key string, lo bigint, hi bigint"),
        ["key"],
        task_rows,
    )
    expected = [
        (key, lo, hi, len(labels), min(labels))
        for key, lo, hi in probes
        if (
            labels := [
                n
                for k, start, end, n in intervals
                if k == key and start <= lo and end >= hi
            ]
        )
    ]
    assert_same_rows(counts, expected)


@pytest.mark.parametrize("task_rows", [MAX_ROWS_PER_TASK, 100])
def test_conflict_counts_match_with_and_without_skew_handling(spark, task_rows):
    existing = generate_random_stays(4, 400) + OPEN_ENDED_STAYS
    null_dates = [(-1, 1, None, day(9)), (-2, 1, day(9), None), (-3, 1, None, None)]
    requests = [
        *generate_random_stays(5, 300, days=90),
        *OPEN_ENDED_STAYS,
        *null_dates,
        (-4, None, day(1), day(9)),
    ]
    inputs = create_df(spark, requests, STAY_SCHEMA), create_df(
        spark, existing, STAY_SCHEMA
    )
    counts = count_conflicts(*inputs, by="id", label="id", task_rows=task_rows)
    conflicts = {
        request[0]: stays
        for request in requests
        if (stays := find_conflicting_stays(request, existing))
    }
    assert_same_rows(
        counts, [(n, len(stays), min(stays)[0]) for n, stays in conflicts.items()]
    )
    assert_same_rows(
        find_blocked_requests(*inputs, by="id", crowd=task_rows), zip(conflicts)
    )
    pairs = find_blocking_pairs(*inputs, crowd=task_rows).select("new.id", "held.id")
    assert_same_rows(
        pairs, [(n, stay[0]) for n, stays in conflicts.items() for stay in stays]
    )


@pytest.mark.parametrize("crowd", [MAX_ROWS_PER_TASK, 100])
def test_conflicting_pairs_are_listed_once_with_and_without_skew_handling(spark, crowd):
    same_date_stays = [(n, 1, day(30), day(32)) for n in range(400, 550)]
    stays = generate_random_stays(13, 400) + same_date_stays + OPEN_ENDED_STAYS
    pairs = find_conflicting_pairs(
        create_df(spark, stays, STAY_SCHEMA), "id", crowd
    ).select("new.id", "held.id")
    expected = [
        (new[0], old[0])
        for new in stays
        for old in find_conflicting_stays(new, stays)
        if old < new
    ]
    assert_same_rows(pairs, expected)


@pytest.mark.parametrize("task_rows", [MAX_ROWS_PER_TASK, 70])
def test_requests_are_processed_in_order(spark, task_rows):
    requests = generate_random_stays(6, 400, days=120)
    rejected = find_rejected_requests(
        create_df(spark, requests, STAY_SCHEMA), "id", task_rows
    )
    assert_same_rows(
        rejected,
        {request[:1] for request in requests} - set(expected_admitted_groups(requests)),
    )


def test_room_with_accepted_requests_over_task_limit_is_processed_by_period(spark):
    requests = generate_random_stays(15, 900, days=2_500, nights=(1, 2, 3, 5, 0, -2))
    rejected = find_rejected_requests(
        create_df(spark, requests, STAY_SCHEMA), "id", task_rows=30
    )
    assert_same_rows(
        rejected,
        {request[:1] for request in requests} - set(expected_admitted_groups(requests)),
    )


def test_rejected_request_does_not_block_later_requests(spark):
    chain = [
        (1, 1, day(20), day(23)),
        (2, 1, day(22), day(26)),
        (3, 1, day(25), day(28)),
    ]
    assert_same_rows(
        find_rejected_requests(create_df(spark, chain, STAY_SCHEMA), "id"), [(2,)]
    )


@pytest.mark.parametrize("task_rows", [MAX_ROWS_PER_TASK, 60])
def test_statements_are_accepted_atomically(spark, task_rows):
    rng = random.Random(7)
    requests = []
    for stay in generate_random_stays(8, 300, days=200):
        request = (rng.randrange(150), *stay[1:])
        if not find_conflicting_stays(
            request, [other for other in requests if other[0] == request[0]]
        ):
            requests.append(request)
    accepted = find_accepted_statements(
        create_df(spark, requests, STAY_SCHEMA), "id", task_rows
    )
    assert_same_rows(accepted, expected_admitted_groups(requests))


def test_statement_over_task_limit_can_be_accepted(spark):
    large_statement = [(2, 1, day(n), day(n + 1)) for n in range(50)]
    requests = [
        (1, 2, day(0), day(1)),
        *large_statement,
        (3, 1, day(49), day(51)),
        (4, 1, day(50), day(52)),
    ]
    accepted = find_accepted_statements(
        create_df(spark, requests, STAY_SCHEMA), "id", task_rows=10
    )
    assert_same_rows(accepted, [(1,), (2,), (4,)])


def test_admission_passes_keep_only_latest_pending_requests_on_disk(spark):
    chain = [(n, 1, day(n), day(n + 2)) for n in range(24)]
    with scratch_scope(spark):
        accepted = find_accepted_statements(
            create_df(spark, chain, STAY_SCHEMA), "id", task_rows=10
        )
        assert_same_rows(accepted, expected_admitted_groups(chain))
        tables = [
            spark.read.parquet(str(path))
            for path in Path(new_scratch_folder(spark)).parent.iterdir()
        ]
        assert (
            len(tables) > 3 and sum(table.columns != ["turn"] for table in tables) == 1
        )


def test_chained_key_conflicts_reject_alternate_statements(spark):
    chain = [(n, n + offset) for n in range(60) for offset in (0, 1)]
    df = create_df(spark, chain, "id bigint, key bigint")
    rejected = find_key_conflict_statements(df, "id", "key", task_rows=70)
    assert_same_rows(rejected, zip(range(1, 60, 2)))


def test_independent_statement_chains_are_resolved_in_separate_queues(
    spark, monkeypatch
):
    queue_counts = []
    original_sweep = admission._sweep

    def count_queues(df):
        queue_counts.append(df.select("queue").distinct().count())
        return original_sweep(df)

    monkeypatch.setattr(admission, "_sweep", count_queues)
    statement_ids = [
        100 * chain + position for chain in range(20) for position in range(12)
    ]
    requests = [
        (n, n + offset, day(1), day(2)) for n in statement_ids for offset in (0, 1)
    ]
    assert_same_rows(
        find_accepted_statements(create_df(spark, requests, STAY_SCHEMA), "id"),
        expected_admitted_groups(requests),
    )
    assert queue_counts == [20 * 13, 20]


@pytest.mark.parametrize("task_rows", [MAX_ROWS_PER_TASK, 7])
def test_edits_and_version_history_match_with_and_without_blocks(spark, task_rows):
    rng = random.Random(16)

    def random_value(non_null_rate):
        return rng.randrange(99) if rng.random() < non_null_rate else None

    edits = [
        (seq, rng.choice([1] * 20 + [2]), random_value(0.5), random_value(0.05))
        for seq in range(90)
    ]
    current, expected = {1: (-1, -1), 2: (-2, -2)}, []
    base_df = create_df(
        spark, [(key, *row) for key, row in current.items()], "key int, a int, b int"
    )
    for seq, key, *updates in edits:
        old = current[key]
        current[key] = tuple(
            previous if new is None else new for previous, new in zip(old, updates)
        )
        expected.append((seq, *old, *current[key]))
    edits_df = create_df(spark, edits, "seq int, key int, a int, b int")
    applied = apply_edits(base_df, edits_df, "key", ["a", "b"], task_rows)
    assert_same_rows(applied.select("seq", "old.*", "new.*"), expected)

    history = build_version_history(
        edits_df.withColumn("valid_from", col("seq")), "key", task_rows
    )
    seqs_per_key = [
        [seq for seq, edit_key, *_ in edits if edit_key == key] for key in current
    ]
    expected_history = [
        row
        for seqs in seqs_per_key
        for row in zip(range(1, 99), seqs, [*seqs[1:], None])
    ]
    assert_same_rows(history.select("place", "seq", "valid_to"), expected_history)


@pytest.mark.parametrize("pool_rooms", [ROOMS_PER_POOL, 1])
def test_room_assignment_is_valid_complete_and_independent_of_task_size(
    spark, pool_rooms
):
    rooms = {1: "a", 2: "a", 3: "a", 4: "b", 5: "b", 6: "a"}
    booked = generate_random_stays(9, 60, days=100, nights=(1, 2, 4))
    stays = {
        s[0]: (rooms[s[1]], *s[2:])
        for s in generate_random_stays(10, 150, 100, (1, 2, 3, 9))
    }
    schema = STAY_SCHEMA.replace("room_id bigint", "room_type string")
    requests_df = with_tick_intervals(
        create_df(spark, [(n, *stay) for n, stay in stays.items()], schema)
    )
    rooms_df = create_df(spark, rooms.items(), "room_id bigint, room_type string")
    booked_df = with_tick_intervals(create_df(spark, booked, STAY_SCHEMA))
    assignments = collect_tuples(
        assign_stays_to_rooms(
            requests_df, "id", rooms_df, booked_df, MAX_ROWS_PER_TASK, pool_rooms
        )
    )
    assert_same_rows(
        assign_stays_to_rooms(requests_df, "id", rooms_df, booked_df, 10, pool_rooms),
        assignments,
    )

    assert 0 < len(assignments) == len(dict(assignments)) < len(stays)
    for n, room in assignments:
        room_type, *dates = stays.pop(n)
        assert rooms[room] == room_type and not find_conflicting_stays(
            (n, room, *dates), booked
        )
        booked.append((n, room, *dates))
    for n, (room_type, *dates) in stays.items():
        assert all(
            find_conflicting_stays((n, room, *dates), booked)
            for room in rooms
            if rooms[room] == room_type
        )


@pytest.mark.parametrize("task_rows", [MAX_ROWS_PER_TASK, 80])
def test_connected_components_handles_long_chains_and_large_star_graphs(
    spark, task_rows
):
    nodes = random.Random(11).sample(range(-500, 500), 400)
    chain = nodes[:200]
    star = nodes[200:300]
    pairs = list(zip(nodes[300:350], nodes[350:]))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *pairs,
        *pairs,
    ]
    components = connected_components(
        create_df(spark, edges, "a bigint, b bigint"), task_rows
    )
    groups = [chain, star, *pairs]
    assert_same_rows(
        components,
        [(node, min(group), len(group)) for group in groups for node in group],
    )


@pytest.mark.parametrize("task_rows", [MAX_ROWS_PER_TASK, 90])
def test_key_changes_are_replayed_through_shared_temporary_key(spark, task_rows):
    rng = random.Random(12)

    def random_key():
        return 99 if rng.random() < 0.3 else rng.randrange(14)

    changes = [(seq, random_key(), random_key()) for seq in range(250)] + [
        (300, 500, 501),
        (301, 501, 500),
    ]
    keys = [*range(9), 500]
    result = replay_changes(
        create_df(spark, zip(keys), "id bigint"),
        create_df(spark, changes, "seq bigint, old_key bigint, new_key bigint"),
        task_rows,
    )
    expected = trace_key_changes(keys, changes)
    assert max(Counter(change[1] for change in expected).values()) == 1
    assert_same_rows(result, expected)
