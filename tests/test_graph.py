"""Test the graph algorithms and story clustering against brute-force reference implementations."""

import random
from collections import defaultdict

import numpy as np
import pytest

from sectorpulse.models.queries import sector_story_counts, story_clusters
from sectorpulse.operators.graph import connected_components, page_rank
from tests.builders import JULY, event, mention, write_dataset
from tests.compare import assert_rows, collect_rows, run_sql


def find_reference_components(node_sets: list[set]) -> set[frozenset]:
    """Compute connected components by merging overlapping node sets."""
    component_by_node = {}
    for nodes in node_sets:
        merged = frozenset(nodes).union(
            *(component_by_node.get(node, ()) for node in nodes)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_of_chains_stars_and_random_edges(spark):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(400)] + [(1000, n) for n in range(1001, 1200)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    edges += [(5000, 5000), (6001, 6000), (6000, 6001), (None, 1), (7000, None)]
    nodes_by_component = defaultdict(set)
    for row in collect_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int"))
    ):
        nodes_by_component[row["component"]].add(row["node"])
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == find_reference_components(
        [{a, b} for a, b in edges if a != b and None not in (a, b)]
    )


@pytest.mark.parametrize("large", [False, True])
def test_page_rank_matches_power_iteration(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng, num_nodes = random.Random(2), 40
    weights = np.zeros((num_nodes, num_nodes))
    weights[0, 1:] = 1
    for _ in range(60):
        weights[rng.randrange(num_nodes // 2), rng.randrange(1, num_nodes)] = (
            rng.randint(1, 9)
        )
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_nodes
    )
    ranks = np.full(num_nodes, 1 / num_nodes)
    for _ in range(7):
        ranks = 0.15 / num_nodes + 0.85 * ranks @ transition_matrix

    edges = [
        (src, dst, int(weights[src, dst])) for src, dst in np.argwhere(weights).tolist()
    ]
    result_df = page_rank(
        spark.createDataFrame(edges, "source int, target int, weight bigint"),
        iterations=7,
    )
    assert_rows(
        result_df,
        [
            {
                "node": n,
                "rank": float(ranks[n]),
                "in_weight": int(weights[:, n].sum()),
                "out_weight": int(weights[n].sum()),
            }
            for n in range(num_nodes)
        ],
    )


def test_story_clusters_match_reference_components(spark, data):
    mentions = run_sql(
        data,
        "SELECT globaleventid AS id, mentionidentifier AS article FROM news_mentions",
    )
    event_ids_by_article = defaultdict(set)
    for row in mentions:
        if row["id"] is not None:
            event_ids_by_article[row["article"] or ("alone", row["id"])].add(row["id"])
    expected = [
        {"globaleventid": event_id, "story_id": min(story), "story_size": len(story)}
        for story in find_reference_components(list(event_ids_by_article.values()))
        for event_id in story
    ]
    assert_rows(story_clusters(spark, data), expected)


def test_story_can_be_connected_through_event_outside_trend_cell(spark, tmp_path):
    event_ids_by_article = {
        "first": ["1", "foreign"],
        "second": ["foreign", "2", "3"],
        "": ["3", "4"],
    }
    data_dir = write_dataset(
        tmp_path,
        news_events=[
            event(event_id)
            for event_id in ("1", "1", "2", "3", "4", "unmentioned", None)
        ],
        news_mentions=[
            mention(event_id, mentionidentifier=article)
            for article, ids in event_ids_by_article.items()
            for event_id in ids
        ],
    )
    group_key = {"state": "CA", "month": JULY, "sector": "BUS"}
    assert_rows(
        sector_story_counts(spark, data_dir),
        [{**group_key, "events": 4, "stories": 2, "largest_story_percent": 75.0}],
    )
