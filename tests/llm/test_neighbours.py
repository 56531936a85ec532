"""Tests for nearest neighbour search, using brute-force search as the reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from sectorpulse.llm import neighbours
from sectorpulse.llm.kd_tree import KdTree
from sectorpulse.llm.neighbours import (
    Projection,
    chi_square_quantile,
    find_nearest_neighbours,
    search_cell,
)
from sectorpulse.llm.queries import embedding_neighbours
from tests.llm.builders import make_embeddings_df, read_table_rows


def make_clustered_vectors(count: int, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = rng.standard_normal((40, 24))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids[rng.integers(40, size=count)] + 0.02 * rng.standard_normal(
        (count, 24)
    )


def compute_recall(results: list, vectors: np.ndarray, k: int) -> float:
    """Return recall@k over every 20th query, after validating the ranks and scores of its results."""
    hits = []
    for query_id in range(0, len(vectors), 20):
        query_rows = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        scores = vectors @ vectors[query_id]
        assert [row.rank for row in query_rows] == list(range(1, k + 1))
        assert [row.score for row in query_rows] == pytest.approx(
            scores[[row.vec_id for row in query_rows]], rel=1e-12
        )
        assert query_rows == sorted(
            query_rows, key=lambda row: (-row.score, row.vec_id)
        )
        scores[query_id] = -math.inf
        hits.append(
            len({row.vec_id for row in query_rows} & set(np.argsort(-scores)[:k]))
        )
    return np.mean(hits) / k


def test_recall_on_sample_data(spark, sample_data):
    vectors = np.array(
        [row["embedding"] for row in read_table_rows(sample_data, "embeddings")]
    )
    assert (
        compute_recall(embedding_neighbours(spark, sample_data).collect(), vectors, 20)
        >= 0.95
    )


@pytest.mark.parametrize("spread", [0, 1])
def test_recall_across_many_cells_with_equal_and_unequal_norms(spark, spread):
    vectors = make_clustered_vectors(3000) * np.random.default_rng(1).lognormal(
        0, spread, (3000, 1)
    )
    df = make_embeddings_df(spark, enumerate(vectors))
    result_df = find_nearest_neighbours(
        df.filter("vec_id % 20 = 0"), df, count=10, cell_rows=100, sample_rows=128
    )
    assert compute_recall(result_df.collect(), vectors, 10) >= 0.95


def test_early_stopping_prunes_most_candidates_in_clustered_cell(monkeypatch):
    vectors = make_clustered_vectors(20_000)
    pair_counts = []
    norms = np.linalg.norm(vectors, axis=1)
    points = pa.table(
        {"vec_id": range(len(vectors)), "vector": list(vectors), "norm": norms}
    )
    queries = (
        points[:50]
        .rename_columns({"vec_id": "query_id"})
        .append_column("floor", [[-math.inf] * 50])
    )
    original_verify = neighbours._TopKResults.verify

    def verify_spy(results, query_indices, candidate_indices, tolerance):
        pair_counts.append(len(query_indices) * len(candidate_indices))
        original_verify(results, query_indices, candidate_indices, tolerance)

    monkeypatch.setattr(neighbours._TopKResults, "verify", verify_spy)
    projection = Projection(
        np.random.default_rng(0).standard_normal((25, 8)),
        norms.max(),
        chi_square_quantile(0.95, 8),
    )
    ((query_ids, _, _),) = search_cell(projection, 10, queries, points)
    assert len(query_ids) == 500
    assert sum(pair_counts) < 0.5 * 50 * len(vectors)


def test_handles_invalid_rows_ties_and_duplicates(spark):
    invalid_rows = [
        (1, None),
        (2, []),
        (3, [0, 0]),
        (4, [1, None]),
        (5, [math.nan, 1]),
        (6, [math.inf, 1]),
    ]
    duplicates = [(vec_id, [1, 1]) for vec_id in range(100, 400)]
    df = make_embeddings_df(
        spark,
        [
            *invalid_rows,
            (None, [9, 9]),
            (7, [3]),
            (7, [3]),
            (8, [-1, 0, 5]),
            *duplicates,
        ],
    )
    results = find_nearest_neighbours(
        df.filter("vec_id <= 7 OR vec_id IN (100, 399)"), df, count=3
    ).collect()
    assert sorted(map(tuple, results)) == [
        *((7, 1, 100, 3), (7, 2, 101, 3), (7, 3, 102, 3)),
        *((100, 1, 7, 3), (100, 2, 101, 2), (100, 3, 102, 2)),
        *((399, 1, 7, 3), (399, 2, 100, 2), (399, 3, 101, 2)),
    ]


def test_norm_overflow_does_not_affect_other_results(spark):
    df = make_embeddings_df(spark, enumerate([[1, 0], [2, 0], [1.7e308, 1.7e308]]))
    assert sorted(map(tuple, find_nearest_neighbours(df, df).collect())) == [
        (0, 1, 1, 2),
        (1, 1, 0, 2),
    ]


@pytest.mark.parametrize(
    ("vectors", "expected"),
    [([], []), ([[1, 0], [-2, 0]], [(0, 1, 1, -2), (1, 1, 0, -2)])],
)
def test_fewer_candidates_than_requested(spark, vectors, expected):
    df = make_embeddings_df(spark, enumerate(vectors))
    assert sorted(map(tuple, find_nearest_neighbours(df, df).collect())) == expected


def test_kd_tree_gaps_are_lower_bounds_on_distances():
    points = np.vstack([make_clustered_vectors(500)[:, :4], np.ones((300, 4))])
    tree = KdTree.fit(points, 30)
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert (
        tree.squared_gaps(points)[:, tree.leaf_of(points)] <= squared_distances + 1e-12
    ).all()


@pytest.mark.parametrize(
    ("probability", "degrees", "tabled"),
    [(0.95, 1, 3.841), (0.95, 8, 15.507), (0.5, 6, 5.348)],
)
def test_chi_square_quantiles(probability, degrees, tabled):
    assert chi_square_quantile(probability, degrees) == pytest.approx(tabled, abs=1e-3)
