"""Test near-duplicate embedding detection against a brute-force baseline."""

import logging
import math

import numpy as np

from sectorpulse.llm.embedding_dedup import GraphSettings, find_near_duplicate_vectors
from sectorpulse.llm.proximity_graph import robust_prune
from tests.llm.builders import find_reference_components, make_embeddings_df


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_with_duplicates(
    num_base: int, num_pairs: int, cluster_size: int
) -> np.ndarray:
    """Generate random vectors with injected duplicates.

    Add pairs with cosine similarity on either side of 0.9, one dense cluster, and exact copies of up to 50 of the
    cluster's vectors.
    """
    rng = np.random.default_rng(3)
    base = l2_normalize(rng.standard_normal((num_base, 64)))
    orthogonal = rng.standard_normal((num_pairs, 64))
    orthogonal = l2_normalize(
        orthogonal
        - (orthogonal * base[:num_pairs]).sum(axis=1, keepdims=True) * base[:num_pairs]
    )
    cosine = rng.uniform(0.89, 0.93, (num_pairs, 1))
    cluster = base[-1] + 0.015 * rng.standard_normal((cluster_size, 64))
    return np.vstack(
        [
            base,
            3 * (cosine * base[:num_pairs] + np.sqrt(1 - cosine**2) * orthogonal),
            cluster,
            cluster[:50],
        ]
    )


def compare_to_ground_truth(
    spark, vectors: np.ndarray, settings: GraphSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Check for false positives, then return the detected and true edge counts for each vector."""
    result = (
        find_near_duplicate_vectors(
            make_embeddings_df(spark, enumerate(vectors)), 0.9, settings
        )
        .toArrow()
        .sort_by("vec_id")
    )
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    true_components = find_reference_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    edge_counts = result["n_links"].to_numpy()
    components = result["component_id"].to_numpy()
    assert (edge_counts <= adjacency.sum(axis=1) - 1).all()
    assert all(
        true_components[vec_id] == true_components[component]
        for vec_id, component in enumerate(components)
    )
    assert ((np.bincount(components)[components] > 1) == (edge_counts > 0)).all()
    return edge_counts, adjacency.sum(axis=1) - 1


def test_recall_near_threshold_and_in_multi_shard_cluster(spark):
    edge_counts, true_counts = compare_to_ground_truth(
        spark,
        make_vectors_with_duplicates(4000, 600, 1200),
        GraphSettings(shard_rows=256),
    )
    assert edge_counts[:600].sum() >= 0.95 * true_counts[:600].sum()
    assert edge_counts.sum() >= 0.999 * true_counts.sum()


def test_failed_recall_check_widens_search(spark, caplog):
    caplog.set_level(logging.INFO, "sectorpulse")
    low_recall_settings = GraphSettings(
        shard_rows=64, degree=2, probes=2, beam=1, sample_rows=256, min_recall=0.97
    )
    edge_counts, true_counts = compare_to_ground_truth(
        spark, make_vectors_with_duplicates(1500, 300, 0), low_recall_settings
    )
    assert caplog.text.count("Recall with") > 1
    assert edge_counts.sum() >= 0.97 * true_counts.sum()


def test_edge_case_rows(spark):
    invalid_rows = [
        (1, None),
        (2, []),
        (3, [0, 0]),
        (4, [0, 0]),
        (5, [1, None]),
        (6, [math.nan, 1]),
        (7, [math.inf, 1]),
    ]
    similar_rows = [
        (10, [1, 0]),
        (10, [1, 0]),
        (11, [1, 0]),
        (12, [1e200]),
        (13, [1e-200, 0, 1e-202]),
        (None, [1, 0]),
    ]
    result = find_near_duplicate_vectors(
        make_embeddings_df(
            spark, [*invalid_rows, *similar_rows, (14, [-1, 0]), (15, [1e308] * 4)]
        )
    ).collect()
    assert sorted(row[:4] for row in result) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(1, 8)),
        *((vec_id, 3, 10, vec_id == 10) for vec_id in range(10, 14)),
        (14, 0, 14, True),
        (15, 0, 15, True),
    ]


def test_empty_table(spark):
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []


def test_pruning_keeps_nearest_neighbour_in_each_direction():
    angles = np.arange(5) * 0.1
    neighbours = robust_prune(
        np.column_stack([np.cos(angles), np.sin(angles)]), degree=4, seed=0
    )
    assert sorted(neighbours[2]) == [-1, -1, 1, 3]
