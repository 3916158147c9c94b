"""Test the trie-based Jaccard similarity join against brute-force pairwise comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from innledger.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_by_jaccard_similarity,
)
from innledger.llm.set_trie import ProbeBatch, SetTrie
from tests.llm.corpus import (
    documents,
    make_near_duplicate,
    brute_force_jaccard,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df

SETS = st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=1, max_size=12)


def near_duplicate_texts():
    """Generate borderline clusters, a large cluster, an edit chain, boilerplate and edge cases."""
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \n",
        "",
        "one",
        "ONE",
        "one two",
        "É",
        "é",
        "a a a a a a",
        "a\ta a a a",
    ]
    for n_words in [*range(3, 40, 3), 80, 150, 400]:
        original = generate_text(rng, n_words)
        texts += [
            make_near_duplicate(rng, original, rng.randint(0, 1 + n_words // 40))
            for _ in range(6)
        ]
    frequent_text, boilerplate, chain_text = (
        generate_text(rng, 120),
        generate_text(rng, 60),
        generate_text(rng, 100),
    )
    texts += [frequent_text] * 100 + [
        make_near_duplicate(rng, frequent_text, rng.randint(1, 3)) for _ in range(80)
    ]
    texts += [
        f"{generate_text(rng, rng.randint(1, 30))} {boilerplate}" for _ in range(50)
    ]
    texts += [chain_text := make_near_duplicate(rng, chain_text, 1) for _ in range(40)]
    rng.shuffle(texts)
    return texts


@settings(max_examples=200, deadline=None)
@given(SETS, SETS, st.fractions(Fraction(1, 10), 1, max_denominator=10))
def test_trie_join_matches_brute_force(indexed_sets, probe_sets, threshold):
    left, right = (
        [np.array(sorted(members)) for members in sets]
        for sets in (indexed_sets, probe_sets)
    )
    matches = SetTrie(left).join(
        ProbeBatch(right), threshold, np.ones((len(left), len(right)), bool)
    )
    assert sorted((i, j) for i, probe_ids in matches for j in probe_ids) == [
        (i, j)
        for i, a in enumerate(indexed_sets)
        for j, b in enumerate(probe_sets)
        if len(a & b) >= threshold * len(a | b)
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "block"),
    [(4, 0.85, 1 << 18), (5, 0.8, 3000), (1, 0.5, 20_000)],
)
def test_clusters_match_brute_force(spark, many_partitions, width, threshold, block):
    texts = near_duplicate_texts()
    docs = with_conflicting_columns(documents(spark, texts))
    expected = brute_force_jaccard(dict(enumerate(texts)), width, threshold)
    clusters_with_counts = cluster_by_jaccard_similarity(
        docs, width, threshold, count_links=True, block_shingles=block
    )
    assert_same_rows(clusters_with_counts, expected)
    clusters = cluster_by_jaccard_similarity(
        docs, width, threshold, block_shingles=block
    )
    assert_same_rows(clusters, [row[:3] for row in expected])


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(400_000)]
    with_different_suffix = words[:330_000] + [f"x{i}" for i in range(70_000)]
    texts = [
        words[:23],
        words[:20],
        words[4:23],
        words,
        words[10_000:],
        with_different_suffix,
    ]
    result = cluster_by_jaccard_similarity(
        documents(spark, map(" ".join, texts)), 4, 0.85
    )
    assert_same_rows(
        result.select("doc_id", "component_id"), enumerate([0, 0, 2, 3, 3, 5])
    )


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    def make_docs(rows):
        return with_conflicting_columns(
            create_df(spark, rows, "doc_id int, text string")
        )

    text = generate_text(random.Random(1), 100)
    expected = [(-1, text), (3, "b"), (4, None), (5, None), (None, text)]
    docs = make_docs([*expected, (-1, text), (2, text + " more"), (3, "a")])
    assert_same_rows(drop_near_duplicates(docs), make_docs(expected))


def test_handles_empty_input(spark):
    assert cluster_by_jaccard_similarity(documents(spark, [])).isEmpty()
