from unittest.mock import patch

import numpy as np
import pytest

from tallyshelf.llm import vector_duplicates
from tallyshelf.llm.queries import near_duplicate_vectors, read_corpus_table
from tallyshelf.llm.vector_duplicates import duplicate_vector_groups
from tests.llm.odd_rows import EDGE_CASE_VECTORS, make_vector_table
from tests.llm.plain_groups import find_connected_components
from tests.support.compare import assert_rows


def reference_duplicate_groups(rows: list[tuple], threshold: float) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors @ vectors.T / np.outer(norms, norms)
    adjacency = (cosines >= threshold) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    groups = zip(
        ids.tolist(),
        adjacency.sum(axis=1).tolist(),
        find_connected_components(ids, adjacency),
    )
    return [
        (vec_id, degree, group_id, vec_id == group_id)
        for vec_id, degree, group_id in groups
    ]


def make_clustered_vectors(dim: int) -> list[tuple]:
    """Generate one cluster with a third of the rows, looser ones near the threshold, and exact duplicates."""
    rng = np.random.default_rng(dim)
    cluster_ids = np.where(np.arange(900) < 300, 0, rng.integers(150, size=900))
    noise = rng.choice([0, 0.05, 0.14, 0.2], (900, 1)) * rng.normal(size=(900, dim))
    vectors = rng.normal(size=(150, dim))[cluster_ids] + noise
    vectors *= rng.choice([1, 1, 7], (900, 1))
    labels = (rng.random(900) < 0.1).astype(int)
    return list(zip(rng.permutation(900).tolist(), vectors.tolist(), labels.tolist()))


@pytest.mark.parametrize(
    "width, block_width, cell_rows, threshold",
    [
        (64, 8, 10_000, 0.98),
        (64, 8, 200, 0.98),
        (64, 8, 40, 0.98),
        (13, 2, 20, 0.98),
        (3, 8, 50, 0.9),
    ],
)
def test_groups_match_brute_force_across_cell_and_tile_sizes(
    spark, width, block_width, cell_rows, threshold
):
    rows = make_clustered_vectors(width)
    actual_df = duplicate_vector_groups(
        make_vector_table(spark, rows),
        threshold,
        "label",
        block_width,
        cell_rows * width,
    )
    assert_rows(actual_df, reference_duplicate_groups(rows, threshold))


def test_corpus_groups_match_brute_force(spark, corpus_dir):
    rows = read_corpus_table(spark, corpus_dir, "embeddings").collect()
    assert_rows(
        near_duplicate_vectors(spark, corpus_dir),
        reference_duplicate_groups(rows, 0.98),
    )


def test_vectors_in_small_label_groups_are_not_replicated(spark, corpus_dir):
    embeddings = read_corpus_table(spark, corpus_dir, "embeddings")
    with patch.object(
        vector_duplicates, "map_tiles", wraps=vector_duplicates.map_tiles
    ) as spy:
        duplicate_vector_groups(embeddings)
    assert 0 < spy.call_args.args[0].count() <= embeddings.count()


def test_groups_edge_case_vectors(spark):
    extreme_rows = [(12, [1e300, 1e290, 0.0], 1), (13, [1e-300, 0.0, 0.0], 1)]
    assert_rows(
        duplicate_vector_groups(
            make_vector_table(spark, EDGE_CASE_VECTORS + extreme_rows)
        ),
        [(n, 3, 0, n == 0) for n in (0, 1, 12, 13)]
        + [(n, 0, n, True) for n in (None, *range(2, 11))]
        + [(11, 1, 11, True)] * 2,
    )


def test_labels_can_be_ignored(spark):
    df = make_vector_table(spark, [(1, [1.0, 0.0], None), (2, [1.0, 0.1], 5)])
    assert_rows(
        duplicate_vector_groups(df, within=None), [(1, 1, 1, True), (2, 1, 1, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(duplicate_vector_groups(make_vector_table(spark, [])), [])
