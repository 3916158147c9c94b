"""Test that shards are balanced, have contiguous slots and preserve the source distribution."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from innledger.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_tuples

SOURCE_SIZES = {"hot": 2000, "large": 700, "small": 55, "single": 1, None: 244}
INPUT_SCHEMA = "doc_id bigint, source string"


@pytest.fixture(scope="module")
def corpus(spark):
    return create_df(spark, enumerate(Counter(SOURCE_SIZES).elements()), INPUT_SCHEMA)


@pytest.fixture(scope="module")
def sharded(corpus):
    return assign_shards(corpus, 7)


def assert_balanced_and_contiguous(assignments, n_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    counts = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert len(slots_by_shard) == n_shards and max(counts) - min(counts) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shards_and_their_prefixes_preserve_source_distribution(sharded):
    rows = collect_tuples(sharded)
    assert sorted(row[0] for row in rows) == list(range(3000))
    assert_balanced_and_contiguous([row[2:] for row in rows], 7)
    for shard in range(7):
        for n_slots in (60, 3000):
            source_counts = Counter(
                row[1] for row in rows if row[2] == shard and row[3] < n_slots
            )
            for source, size in SOURCE_SIZES.items():
                assert (
                    abs(source_counts[source] - source_counts.total() * size / 3000)
                    < 2.5
                )


def test_assignment_depends_on_seed_but_not_partitioning(
    corpus, sharded, many_partitions
):
    assert_same_rows(assign_shards(corpus.repartition(5), 7), sharded)
    assert (
        len(
            set(collect_tuples(assign_shards(corpus, 7, seed=1)))
            & set(collect_tuples(sharded))
        )
        < 30
    )


@pytest.mark.parametrize("rows", [[], [(1, "a")], [(1, "a")] * 9 + [(None, None)] * 4])
def test_handles_nulls_duplicates_and_small_or_empty_input(spark, rows):
    input_df = with_conflicting_columns(create_df(spark, rows, INPUT_SCHEMA))
    result = assign_shards(input_df, 5)
    assert result.columns == input_df.columns
    assert_same_rows(result.drop("shard", "slot"), input_df.drop("shard", "slot"))
    assert_balanced_and_contiguous(collect_tuples(result.select("shard", "slot")), 5)


def test_row_content_breaks_ties_between_duplicate_ids(spark, many_partitions):
    rows = [(doc_id, "a", f"text {i}") for i in range(200) for doc_id in (None, 1)]
    forward, backward = (
        assign_shards(create_df(spark, ordered_rows, f"{INPUT_SCHEMA}, text string"), 5)
        for ordered_rows in (rows, rows[::-1])
    )
    assert_same_rows(forward, backward)


def test_written_shards_are_sorted_by_slot(sharded, tmp_path, many_partitions):
    write_shards(sharded, str(tmp_path / "shards"))
    for shard in range(7):
        part_files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot
            for path in part_files
            for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert len(slots) >= 428 and slots == list(range(len(slots)))
