"""Test the pigeonhole similarity join against brute-force pairwise cosine similarity."""

from math import inf, nan

import numpy as np
import pytest

from innledger.llm.embedding_dedup import cluster_by_cosine_similarity
from tests.llm.corpus import brute_force_components, with_conflicting_columns
from tests.support import assert_same_rows, create_df

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<double>"


def generate_clustered_vectors(dims, threshold):
    """Generate clusters whose similarities straddle the threshold; a third are duplicate vectors."""
    rng = np.random.default_rng(dims)
    centres = rng.standard_normal((12, dims))[rng.integers(0, 12, 300)]
    vectors = centres + rng.standard_normal((300, dims)) * np.sqrt(1 / threshold - 1)
    return rng.permutation(np.vstack([vectors, vectors[[0] * 150], vectors[:5] * 3]))


@pytest.mark.parametrize(
    ("dims", "threshold", "options"),
    [
        (64, 0.95, {}),
        (64, 0.95, {"grid_dims": 8}),
        (20, 0.8, {"block_values": 600, "block_dims": 3}),
        (2, 0.999, {"grid_dims": 4}),
    ],
)
def test_clusters_match_brute_force(spark, many_partitions, dims, threshold, options):
    vectors = generate_clustered_vectors(dims, threshold)
    unit_vectors = dict(
        enumerate(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    )
    components = brute_force_components(unit_vectors, lambda a, b: a @ b >= threshold)
    embeddings = with_conflicting_columns(
        create_df(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    )
    expected = [
        (vec_id, degree, component_id, vec_id == component_id)
        for vec_id, (component_id, degree) in components.items()
    ]
    assert_same_rows(
        cluster_by_cosine_similarity(embeddings, threshold, **options), expected
    )


def test_handles_invalid_vectors_mixed_dimensions_and_null_or_duplicate_ids(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [1.0, -inf]] * 2
    rows = [
        *enumerate(invalid_vectors, start=100),
        *[(1, [1.0, 1.0])] * 2,
        (2, [1e300, 1e300]),
        (3, [1e-300, 1.1e-300]),
        (4, [1.0, 1.0, 0.0]),
        (5, [-1.0, -1.0]),
        (None, [1.0, 1.0]),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (4, 5, *range(100, 112))]
    clustered = [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)]
    assert_same_rows(
        cluster_by_cosine_similarity(create_df(spark, rows, EMBEDDING_SCHEMA)),
        singletons + clustered,
    )


def test_handles_empty_input(spark):
    assert cluster_by_cosine_similarity(
        create_df(spark, [], EMBEDDING_SCHEMA)
    ).isEmpty()
