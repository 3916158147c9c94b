"""Test exact deduplication against grouping by normalised text, and its Bloom prefilter."""

import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from innledger.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from innledger.llm.sieve import BloomFilter, exclude_keys
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import assert_same_rows, create_df, get_physical_plan, collect_tuples

LONG_TEXT = "same start " * 200_000
TEXTS = [
    *(
        None,
        "",
        " ",
        "\t\n",
        "a b",
        "a\x0b\x0c\r b",
        " a b",
        "a b ",
        "A b",
        "a b",
        "b a",
    ),
    *(LONG_TEXT + "x", LONG_TEXT + "y", LONG_TEXT + " x", "alone", *["hot"] * 40),
]


def test_duplicate_groups_match_grouping_by_normalised_text(spark, many_partitions):
    groups = defaultdict(list)
    for doc_id, text in enumerate(TEXTS):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    docs = with_conflicting_columns(documents(spark, TEXTS))
    expected = [
        (doc_id, ids[0], len(ids), doc_id == ids[0])
        for ids in groups.values()
        for doc_id in ids
    ]
    assert_same_rows(find_exact_duplicates(docs), expected)
    expected_docs = docs.filter(col("doc_id").isin([ids[0] for ids in groups.values()]))
    assert_same_rows(drop_exact_duplicates(docs), expected_docs)


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "cc"), (None, "cc")]
    docs = create_df(spark, rows, "doc_id bigint, text string")
    expected = [(1, 1, 3, True)] * 2 + [(None, 1, 3, False), (None, None, 1, True)]
    assert_same_rows(
        find_exact_duplicates(docs), expected + [(None, None, 2, True)] * 2
    )
    assert_same_rows(drop_exact_duplicates(docs), [(1, "a"), (None, "b"), (None, "cc")])


@pytest.mark.parametrize("texts", [[], ["a", "bb"]])
def test_input_without_duplicates_is_unchanged(spark, texts):
    docs = documents(spark, texts)
    assert_same_rows(
        find_exact_duplicates(docs),
        [(doc_id, doc_id, 1, True) for doc_id in range(len(texts))],
    )
    assert_same_rows(drop_exact_duplicates(docs), docs)


def test_bloom_filter_matches_all_keys_with_few_false_positives(spark):
    candidates, unmatched = BloomFilter(spark.range(0, 20_000, 10)).split(
        spark.range(20_000), col("id")
    )
    ids = {row[0] for row in collect_tuples(candidates)}
    assert set(range(0, 20_000, 10)) <= ids and len(ids) < 2600
    assert unmatched.count() == 20_000 - len(ids)


def test_oversized_bloom_filter_skips_broadcast_and_matches_all_rows(spark):
    candidates, _ = BloomFilter(spark.range(1000), max_words=4).split(
        spark.range(2000), col("id")
    )
    assert (
        "Broadcast" not in get_physical_plan(candidates) and candidates.count() == 2000
    )


def test_exclude_keys_retains_false_positives(spark):
    remaining = exclude_keys(spark.range(20_000), "id", spark.range(0, 20_000, 2))
    assert_same_rows(remaining, zip(range(1, 20_000, 2)))
