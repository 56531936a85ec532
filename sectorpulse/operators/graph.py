"""Graph algorithms implemented with joins and aggregations.

No step collects a node's adjacency list, and the edges of high-degree nodes are split across tasks. Every iteration
is materialized, so losing an executor costs at most the current iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    get,
    lit,
    struct,
    xxhash64,
)

from sectorpulse.functions.numbers import sum_columns
from sectorpulse.operators.joins import HotKeys, fits_broadcast, salted_join
from sectorpulse.scratch import materialize_and_clean_up, materialize


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over (``source``, ``target``, ``weight``) edges, starting from uniform ranks.

    A dangling node (one with no outgoing edges) distributes its rank evenly over all nodes. Returns ``node``,
    ``rank``, ``in_weight`` and ``out_weight``.

    Rank that an iteration doesn't propagate along an edge teleports uniformly to all nodes, so the ranks are a
    weighted sum of the walks of each length from a uniform start. Computing those walks takes only one join and one
    aggregation per iteration, over the nodes still reached, and no iteration has to wait for a global aggregate.
    """
    return materialize_and_clean_up(
        lambda: _page_rank(edges, iterations, damping), "ranks"
    )


def _page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    edges = materialize(edges, "links")
    endpoints = edges.selectExpr(
        "stack(2, source, 0L, weight, target, weight, 0L) AS (node, in_weight, out_weight)"
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(*sum_columns("in_weight", "out_weight")), "nodes"
    )
    walks = _compute_walk_mass(edges, nodes, iterations, damping)

    mass_by_length = dict(walks.groupBy("length").sum("mass").collect())
    walk_weights: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            weight * mass_by_length.get(length, 0)
            for length, weight in enumerate(walk_weights, 1)
        )
        walk_weights.insert(0, (1 - propagated_mass) / mass_by_length.get(0, 1))
    ranks = walks.groupBy("node").agg(
        F.sum(get(lit(walk_weights), "length") * col("mass")).alias("rank")
    )
    return ranks.join(nodes, "node")


def _compute_walk_mass(
    edges: DataFrame, nodes: DataFrame, max_length: int, damping: float
) -> DataFrame:
    """Compute the ``mass`` reaching each ``node`` in exactly ``length`` hops, given an initial mass of 1 per node."""
    hot_keys = HotKeys.of_rows(edges, "source")
    # Each walk has at most one row per node, so one size check covers them all. Broadcasting avoids shuffling edges.
    can_broadcast = fits_broadcast(nodes)

    def join_on_source(edge_values: DataFrame, node_values: DataFrame) -> DataFrame:
        lookup = node_values.withColumnRenamed("node", "source")
        if can_broadcast:
            return edge_values.join(broadcast(lookup), "source")
        return salted_join(edge_values, lookup, "source", hot=hot_keys)

    transition_prob = (damping * col("weight") / col("out_weight")).alias("share")
    transitions = materialize(
        join_on_source(edges, nodes).select("source", "target", transition_prob),
        "shares",
    )
    walks = [nodes.select("node", lit(1.0).alias("mass"))]
    for _ in range(max_length):
        contributions = join_on_source(transitions, walks[-1]).selectExpr(
            "target AS node", "share * mass AS mass"
        )
        walks.append(
            materialize(
                contributions.groupBy("node").agg(*sum_columns("mass")), "walks"
            )
        )
    return reduce(
        DataFrame.union,
        (walk.withColumn("length", lit(length)) for length, walk in enumerate(walks)),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with its ``component``, a representative node id.

    The graph is contracted until no edges remain. Each node selects the highest-degree node among itself and its
    neighbours as its parent, then merges into that parent's parent. Stars collapse in one iteration, and ties are
    broken by a hash so that chains shrink by a constant factor regardless of id order. Nodes that have only
    self-loops are omitted.
    """
    return materialize_and_clean_up(lambda: _contract_graph(edges), "components")


def _contract_graph(edges: DataFrame) -> DataFrame:
    edges = _simplify_edges(edges)
    merge_history: list[DataFrame] = []
    while not edges.isEmpty():
        merges, hot_keys = _plan_merges(edges, seed=len(merge_history))
        merge_history.append(merges)
        edges = _simplify_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "a", merges, hot_keys), "b", merges, hot_keys
            )
        )
    if not merge_history:
        return edges.toDF("node", "component")
    labels = reduce(
        lambda acc, mapping: _relabel_nodes(mapping, "leader", acc),
        reversed(merge_history),
    )
    return labels.selectExpr("node", "leader AS component")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct(),
        "edges",
    )


def _plan_merges(edges: DataFrame, seed: int) -> tuple[DataFrame, HotKeys]:
    """Return the ``node`` to ``leader`` merge mapping and the high-degree nodes that need salting."""
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, leader)")
    degrees = materialize(
        directed_edges.groupBy("leader").agg(count("*").alias("degree")), "degrees"
    )
    hot_keys = HotKeys.of_counts(degrees, "leader", "degree")
    candidates = salted_join(
        directed_edges, degrees, "leader", hot=hot_keys
    ).unionByName(degrees.withColumn("node", col("leader")))
    priority = struct("degree", xxhash64("leader", lit(seed)), "leader")
    parents = materialize(
        candidates.groupBy("node").agg(F.max(priority)["leader"].alias("leader")),
        "picks",
    )
    return (
        materialize(_relabel_nodes(parents, "leader", parents, hot_keys), "merges"),
        hot_keys,
    )


def _relabel_nodes(
    df: DataFrame, column: str, merges: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Replace each node id in ``column`` with its leader, leaving unmatched ids unchanged."""
    leaders = merges.selectExpr(f"node AS {column}", "leader AS merged")
    joined = salted_join(df, leaders, column, "left", hot_keys)
    return joined.withColumn(column, coalesce("merged", column)).drop("merged")
