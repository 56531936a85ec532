"""Find near-duplicate embeddings with a robust-pruned proximity graph (Subramanya et al., NeurIPS 2019).

1. Deduplicate identical vectors into nodes. Fit clusters on a sample and assign each node to its two nearest shards.
2. Build a pruned graph per shard and merge each node's adjacency lists.
3. For each node, search the nearest shards from their medoids, expanding the search while it finds matches, and
   verify the matches in double precision.
4. Measure recall by brute force on a sample of nodes. If it is too low, retry with a higher probe count, beam width
   and degree.

Matching pairs are never shuffled. Each task emits a link count and one edge per node, which preserves connectivity.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    size,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from sectorpulse.functions.numbers import sum_columns
from sectorpulse.llm.batches import (
    to_list_array,
    blocks,
    lengths_to_offsets,
    expand_ranges,
    map_batches,
)
from sectorpulse.llm.components import find_local_components, label_components
from sectorpulse.llm.proximity_graph import Graph, robust_prune
from sectorpulse.llm.tiles import Side, search_tiles, repartition_for_compute
from sectorpulse.llm.vectors import (
    directions,
    to_matrix,
    l2_norm,
    paired_dot_products,
    sample,
    valid_vector_or_null,
)
from sectorpulse.scratch import materialize

log = logging.getLogger(__name__)

_SHARDS_PER_NODE = 2
_SAMPLE_ROWS_PER_SHARD = 16
_CLUSTERING_PASSES = 8
_BLOCK_ROWS = 512
# Searches run in single precision, so candidates within this margin below the threshold are also verified.
_SEARCH_TOLERANCE = 1e-4

_NODE_FIELDS = [
    ("node", pa.int64()),
    ("copies", pa.int64()),
    ("vector", pa.list_(pa.float64())),
    ("norm", pa.float64()),
]
_ROUTED_SCHEMA = pa.schema([*_NODE_FIELDS, ("route", pa.list_(pa.int64()))])
_ADJACENCY_SCHEMA = pa.schema(
    [("node", pa.int64()), ("neighbours", pa.list_(pa.int64()))]
)
_MATCH_SCHEMA = pa.schema(
    [("node", pa.int64()), ("links", pa.int64()), ("leader", pa.int64())]
)
_GROUND_TRUTH_SCHEMA = pa.schema([("node", pa.int64()), ("true_links", pa.int64())])


@dataclass(frozen=True)
class GraphSettings:
    """Tuning parameters for building and searching the graph.

    Shards target ``shard_rows`` nodes and are split above twice that size. Each node keeps ``degree`` edges per shard
    and searches ``probes`` shards with beam width ``beam``. At most ``sample_rows`` nodes are collected to fit the
    clusters, and ``audit_rows`` to measure recall, which must reach ``min_recall``.
    """

    shard_rows: int = 2048
    degree: int = 24
    probes: int = 5
    beam: int = 12
    sample_rows: int = 65_536
    audit_rows: int = 2048
    min_recall: float = 0.95
    seed: int = 0


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Group (``vec_id``, ``embedding``) rows by approximate search for cosine similarity of at least ``threshold``.

    Returns one row per id with ``n_links`` (number of direct matches), ``component_id`` (smallest id in its connected
    component), ``kept`` (whether it has that id) and ``audited_recall`` (estimated recall of the whole run, or null
    if the audit sample has no matches).

    Null vectors, zero vectors and vectors with a null or non-finite element or norm never match. Duplicate ids are
    reduced to their maximum vector, and rows with a null id are dropped.
    """
    grouped_by_id = embeddings.where(col("vec_id").isNotNull()).groupBy(
        col("vec_id").cast("bigint").alias("vec_id")
    )
    rows = materialize(
        grouped_by_id.agg(F.max(valid_vector_or_null()).alias("vector")), "vectors"
    )
    distinct_vectors = (
        rows.dropna()
        .groupBy("vector")
        .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )
    nodes = materialize(
        distinct_vectors.select("node", "copies", "vector", l2_norm().alias("norm")),
        "nodes",
    )

    matches, recall = _find_matches_with_recall(nodes, threshold, settings)
    components = label_components(matches.selectExpr("node AS a", "leader AS b"))
    labelled = (
        nodes.join(_sum_link_counts(matches), "node", "left")
        .join(components, "node", "left")
        .selectExpr(
            "vector",
            "nvl(links, 0) + copies - 1 AS n_links",
            "nvl(component, node) AS component",
        )
    )
    # Materialize both sides so that Spark can split the skewed join when a vector has many duplicates.
    return rows.join(materialize(labelled, "linked"), "vector", "left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        coalesce("component", "vec_id").alias("component_id"),
        (coalesce("component", "vec_id") == col("vec_id")).alias("kept"),
        lit(recall).cast("double").alias("audited_recall"),
    )


def _find_matches_with_recall(
    nodes: DataFrame, threshold: float, settings: GraphSettings
) -> tuple[DataFrame, float | None]:
    num_nodes, dimensions = nodes.agg(
        count("*"), coalesce(F.max(size("vector")), lit(1))
    ).first()
    target_shards = (
        math.ceil(_SHARDS_PER_NODE * num_nodes / settings.shard_rows)
        if num_nodes > settings.shard_rows
        else 1
    )
    shards = min(
        target_shards, math.ceil(settings.sample_rows / _SAMPLE_ROWS_PER_SHARD)
    )
    training_sample = sample(
        nodes, "node", num_nodes, min(settings.sample_rows, 256 * shards), settings.seed
    )
    centres = _fit_spherical_kmeans(directions(training_sample, dimensions), shards)
    audit_sample = sample(
        nodes, "node", num_nodes, settings.audit_rows, settings.seed + 1
    )
    partial_counts = map_batches(
        nodes,
        partial(_count_true_links, audit_sample, dimensions, threshold),
        _GROUND_TRUTH_SCHEMA,
    )
    ground_truth = materialize(
        partial_counts.groupBy("node").agg(*sum_columns("true_links")), "true-links"
    )
    while True:
        matches = _find_matches(nodes, centres, threshold, settings)
        audit_counts = ground_truth.join(_sum_link_counts(matches), "node", "left")
        (recall,) = audit_counts.selectExpr(
            "avg(least(nvl(links, 0) / true_links, 1))"
        ).first()
        log.info(
            "Recall with %d probes and a beam of %d: %s",
            settings.probes,
            settings.beam,
            recall,
        )
        is_exhaustive = settings.probes >= len(centres) and settings.beam >= min(
            num_nodes, 2 * settings.shard_rows
        )
        if recall is None or recall >= settings.min_recall or is_exhaustive:
            return matches, recall
        settings = replace(
            settings,
            probes=2 * settings.probes,
            beam=2 * settings.beam,
            degree=settings.degree + 8,
        )


def _sum_link_counts(matches: DataFrame) -> DataFrame:
    return matches.groupBy("node").agg(*sum_columns("links"))


def _find_matches(
    nodes: DataFrame, centres: np.ndarray, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Build and search the graph, returning each node's partial ``links`` counts and local component ``leader``."""
    shards, dimensions = centres.shape

    def build_adjacency(members: pa.Table) -> pa.Table:
        members = members.sort_by("node")
        edges = robust_prune(
            directions(members, dimensions).astype(np.float32),
            settings.degree,
            settings.seed,
        )
        neighbours = to_list_array(
            members["node"].to_numpy()[edges[edges >= 0]],
            lengths_to_offsets((edges >= 0).sum(axis=1)),
        )
        return pa.table([members["node"], neighbours], schema=_ADJACENCY_SCHEMA)

    routed = materialize(
        map_batches(
            nodes,
            partial(_route_to_shards, centres, threshold, settings.probes),
            _ROUTED_SCHEMA,
        ),
        "routes",
    )
    assigned_shard = explode(F.slice("route", 1, _SHARDS_PER_NODE))
    members = Side.of(
        routed.withColumn("shard", assigned_shard),
        "shard",
        "node",
        2 * settings.shard_rows,
    )
    partitioned = repartition_for_compute(
        members.crowded.split(members.rows, "shard", "part", "node"), "shard", "part"
    )
    shard_adjacency = partitioned.groupBy("shard", "part").applyInArrow(
        build_adjacency, from_arrow_schema(_ADJACENCY_SCHEMA)
    )
    adjacency = shard_adjacency.groupBy("node").agg(
        array_distinct(flatten(collect_list("neighbours"))).alias("neighbours")
    )

    graph = members._replace(
        rows=routed.join(adjacency, "node").withColumn("shard", assigned_shard)
    )
    queries = Side.of(
        routed.withColumn("shard", explode("route")),
        "shard",
        "node",
        2 * settings.shard_rows,
    )
    search = partial(_search_shard, shards, dimensions, threshold, settings.beam)
    return materialize(
        search_tiles(queries, graph, "shard", search, _MATCH_SCHEMA), "matches"
    )


def _fit_spherical_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit spherical k-means centroids, initialized from the first points. The input must be in random order."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centres = points[:num_clusters].copy()
    for _ in range(_CLUSTERING_PASSES):
        cluster_sums = np.zeros_like(centres)
        for block in blocks(len(points), _BLOCK_ROWS):
            np.add.at(
                cluster_sums, (points[block] @ centres.T).argmax(axis=1), points[block]
            )
        norms = np.linalg.norm(cluster_sums, axis=1, keepdims=True)
        np.divide(cluster_sums, norms, out=centres, where=norms > 0)
    return centres


def _route_to_shards(
    centres: np.ndarray,
    threshold: float,
    probes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    """List the shards to probe for each node, nearest first. The node is assigned to the first two.

    A large group of near-duplicates spans many shards, so every shard whose centroid meets the threshold is included.
    """
    for batch in batches:
        for block in blocks(len(batch), _BLOCK_ROWS):
            similarity = directions(batch[block], centres.shape[1]) @ centres.T
            lengths = np.maximum(
                (similarity >= threshold).sum(axis=1),
                min(max(probes, _SHARDS_PER_NODE), len(centres)),
            )
            route = np.argsort(-similarity, kind="stable")[expand_ranges(0, lengths)]
            yield [
                *batch[block].columns,
                to_list_array(route, lengths_to_offsets(lengths)),
            ]


def _search_shard(
    shards: int,
    dimensions: int,
    threshold: float,
    beam: int,
    seekers: pa.Table,
    members: pa.Table,
) -> Iterator[list]:
    def find_member_indices(nodes: pa.ChunkedArray) -> np.ndarray:
        return (
            pc.index_in(nodes, members["node"]).fill_null(-1).to_numpy().astype(np.intp)
        )

    source, _ = expand_ranges(0, pc.list_value_length(members["neighbours"]).to_numpy())
    target = find_member_indices(pc.list_flatten(members["neighbours"]))
    points = _NodeArrays(members, shards, dimensions)
    graph = Graph.of_edges(points.directions, source[target >= 0], target[target >= 0])
    for block in blocks(len(seekers), _BLOCK_ROWS):
        queries = _NodeArrays(seekers[block], shards, dimensions)
        similarities = graph.search(
            queries.directions,
            find_member_indices(seekers[block]["node"]),
            threshold,
            beam,
        )
        query_idx, point_idx = np.nonzero(similarities >= threshold - _SEARCH_TOLERANCE)
        is_canonical = _is_canonical_match(
            queries, query_idx, points, point_idx, members["shard"][0].as_py()
        )
        query_idx = query_idx[is_canonical]
        point_idx = point_idx[is_canonical]
        dot_products = paired_dot_products(
            queries.vectors, points.vectors, query_idx, point_idx
        )
        is_match = (
            dot_products / (queries.lengths[query_idx] * points.lengths[point_idx])
            >= threshold
        )
        query_idx = query_idx[is_match]
        point_idx = point_idx[is_match]

        nodes, leaders = find_local_components(
            queries.ids[query_idx], points.ids[point_idx]
        )
        link_counts = np.zeros(len(nodes), np.int64)
        np.add.at(
            link_counts,
            np.searchsorted(nodes, queries.ids[query_idx]),
            points.copies[point_idx],
        )
        np.add.at(
            link_counts,
            np.searchsorted(nodes, points.ids[point_idx]),
            queries.copies[query_idx],
        )
        yield [nodes, link_counts, leaders]


class _NodeArrays:
    """Routed nodes as NumPy arrays. ``steps`` holds each shard's rank in a node's route, or ``shards`` if absent."""

    def __init__(self, rows: pa.Table, shards: int, dimensions: int) -> None:
        self.ids = rows["node"].to_numpy()
        self.copies = rows["copies"].to_numpy()
        self.directions = directions(rows, dimensions).astype(np.float32)
        # Scaling by a power of two preserves the cosine exactly and avoids overflow and underflow when squaring.
        self.vectors = np.ldexp(
            to_matrix(rows["vector"], dimensions),
            -np.frexp(rows["norm"].to_numpy())[1][:, None],
        )
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        node_idx, rank = expand_ranges(
            0, pc.list_value_length(rows["route"]).to_numpy()
        )
        route = pc.list_flatten(rows["route"]).to_numpy()
        self.homes = route[rank < _SHARDS_PER_NODE].reshape(len(rows), -1)
        self.steps = np.full((len(rows), shards), shards, np.min_scalar_type(shards))
        self.steps[node_idx, route] = rank


def _is_canonical_match(
    queries: _NodeArrays,
    query_idx: np.ndarray,
    points: _NodeArrays,
    point_idx: np.ndarray,
    shard: int,
) -> np.ndarray:
    """Return a mask of the pairs to count in this shard.

    A pair can be found up to four times. Only the earliest occurrence in either node's route is counted.
    """
    rank = queries.steps[query_idx, shard]
    forward_rank = queries.steps[query_idx[:, None], points.homes[point_idx]].min(
        axis=1
    )
    reverse_rank = points.steps[point_idx[:, None], queries.homes[query_idx]].min(
        axis=1
    )
    return (rank == forward_rank) & (
        (rank < reverse_rank)
        | (rank == reverse_rank) & (queries.ids[query_idx] < points.ids[point_idx])
    )


def _count_true_links(
    audited: pa.Table,
    dimensions: int,
    threshold: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    ids = audited["node"].to_numpy()
    query_vectors = directions(audited, dimensions)
    link_counts = np.zeros(len(ids), np.int64)
    for batch in batches:
        for block in blocks(len(batch), _BLOCK_ROWS):
            points = batch[block]
            query_idx, point_idx = np.nonzero(
                query_vectors @ directions(points, dimensions).T > threshold + 1e-12
            )
            is_other_node = ids[query_idx] != points["node"].to_numpy()[point_idx]
            np.add.at(
                link_counts,
                query_idx,
                points["copies"].to_numpy()[point_idx] * is_other_node,
            )
    yield [ids[link_counts > 0], link_counts[link_counts > 0]]
