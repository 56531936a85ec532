"""Find connected components and label each with its minimum node ID."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorpulse.llm.batches import map_batches
from sectorpulse.operators.graph import connected_components
from sectorpulse.operators.joins import salted_join
from sectorpulse.scratch import materialize

# Session config: the maximum number of edges to process in memory in a single task. Edges are counted up front.
MAX_TASK_LINKS = "spark.sectorpulse.maxTaskLinks"
_DEFAULT_TASK_LINKS = 1_000_000

_EDGE_SCHEMA = pa.schema([("a", pa.int64()), ("b", pa.int64())])
_LABEL_SCHEMA = pa.schema([("node", pa.int64()), ("component", pa.int64())])


def label_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with its ``component``, the minimum node ID it can reach.

    Self-loops are dropped. Graphs too large for one task use join-based contraction, with identical results.
    """
    edges_df = materialize(edges_df.select("a", "b").filter("a != b"), "links")
    if edges_df.count() <= int(
        edges_df.sparkSession.conf.get(MAX_TASK_LINKS, str(_DEFAULT_TASK_LINKS))
    ):
        return materialize(
            map_batches(
                edges_df.coalesce(1), _find_partition_components, _LABEL_SCHEMA
            ),
            "components",
        )
    components_df = connected_components(edges_df)
    min_ids_df = components_df.groupBy("component").agg(F.min("node").alias("smallest"))
    labeled_df = salted_join(components_df, min_ids_df, "component").selectExpr(
        "node", "smallest AS component"
    )
    return materialize(labeled_df, "components")


def find_local_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find connected components in memory, returning the nodes and the minimum node ID reachable from each."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        src, dst = parent[src], parent[dst]
    return nodes, nodes[parent]


def _find_partition_components(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    edges = pa.Table.from_batches(
        [batch.cast(_EDGE_SCHEMA) for batch in batches], _EDGE_SCHEMA
    )
    yield find_local_components(edges["a"].to_numpy(), edges["b"].to_numpy())
