"""Partition a corpus into equal-sized shards with few cross-shard links (Ugander and Backstrom, WSDM 2013).

Uses balanced label propagation. Linked documents start evenly distributed. In each iteration, a join looks up the
shards of every document's neighbours, and a move is proposed to the shard with the most. Moves are accepted within the
shard size bounds, prioritising those that remove the most cross-shard links per byte. Unlinked documents can go
anywhere, so they are assigned last to balance the shards.
"""

import logging
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from sectorpulse.functions.numbers import sum_columns
from sectorpulse.llm.offsets import with_offsets
from sectorpulse.operators.joins import HotKeys, salted_join
from sectorpulse.scratch import materialize

log = logging.getLogger(__name__)

# Moves are accepted or rejected in groups, keyed by source shard, target shard, gain per byte in powers of four, and a
# hash bucket that yields about this many groups per gain level. The group count therefore scales with the square of
# the shard count, not with the corpus size.
_NUM_MOVE_GROUPS = 8192
_MOVE_GROUP_KEYS = ["shard", "target", "worth", "lot"]


def assign_shards(
    docs_df: DataFrame,
    links_df: DataFrame,
    num_shards: int = 24,
    imbalance: float = 0.02,
    max_iterations: int = 10,
) -> DataFrame:
    """Assign each row of ``doc_id`` and ``size`` a ``shard`` and a contiguous, zero-based ``slot`` within it.

    ``links_df`` holds id pairs in columns ``a`` and ``b``. No shard exceeds the mean size by more than the fraction
    ``imbalance`` plus one document, and a connected component larger than a shard is split. Other columns are
    preserved, except for any named ``shard`` or ``slot``.

    A size that is null or below 1 counts as 1. Rows with a null id have no links, and rows that share a linked id move
    together. Duplicate links, self-links and links to unknown ids are ignored. Ties are broken deterministically by
    hash.
    """
    if num_shards < 1:
        raise ValueError(f"At least one shard is needed, got {num_shards}")
    bidirectional_df = links_df.filter("a != b").selectExpr(
        "stack(2, a, b, b, a) AS (doc_id, neighbour)"
    )
    edges_df = materialize(bidirectional_df.distinct(), "arcs")
    size = greatest(col("size").cast("bigint"), lit(1)).alias("size")
    sized_df = docs_df.drop("shard", "slot").select(
        "doc_id", size, struct("*").alias("row")
    )
    flagged_df = materialize(
        sized_df.join(
            edges_df.selectExpr("doc_id", "true AS linked").distinct(), "doc_id", "left"
        ),
        "sizes",
    )
    linked_df = flagged_df.filter("linked").drop("linked")
    unlinked_df = flagged_df.filter("linked IS NULL").drop("linked")
    total_size, linked_size, mean_size = flagged_df.selectExpr(
        "nvl(sum(size), 0)",
        "nvl(sum(size) FILTER (WHERE linked), 0)",
        "nvl(avg(size), 0)",
    ).first()

    # If the unlinked documents can fill the remaining capacity, the linked ones need no tolerance and no lower bound.
    max_load = max(total_size, linked_size * (1 + imbalance)) / num_shards
    min_load = (
        linked_size * (1 - imbalance) / num_shards
        if max_load > total_size / num_shards
        else 0
    )
    labels_df, loads = _fill_least_loaded_shards(
        linked_df.groupBy("doc_id").agg(*sum_columns("size")),
        np.zeros(num_shards, np.int64),
    )
    labels_df, loads = _propagate_labels(
        labels_df, edges_df, loads, (min_load, max_load), max_iterations
    )
    assigned_df = linked_df.join(labels_df.select("doc_id", "shard"), "doc_id")
    # Assign large documents first so that the small ones can even out the remaining imbalance.
    for size_filter in (col("size") > mean_size, col("size") <= mean_size):
        tier_df, loads = _fill_least_loaded_shards(
            unlinked_df.filter(size_filter), loads
        )
        assigned_df = assigned_df.unionByName(tier_df)
    slotted_df = with_offsets(
        materialize(assigned_df, "placed"),
        "slot",
        lit(1),
        key=["doc_id"],
        within=["shard"],
    )
    return slotted_df.select("row.*", "shard", "slot")


def link_equal_values(docs_df: DataFrame, column: str) -> DataFrame:
    """Link each ``doc_id`` to the smallest one with the same value, connecting a group without enumerating all pairs.

    ``docs_df`` is read twice. Null values produce no links.
    """
    groups_df = (
        docs_df.groupBy(column)
        .agg(F.min("doc_id").alias("b"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    groups_df = materialize(groups_df, "groups")
    members_df = docs_df.select(column, col("doc_id").alias("a"))
    return salted_join(
        members_df,
        groups_df,
        column,
        hot=HotKeys.of_counts(groups_df, column, "copies"),
    ).select("a", "b")


def _fill_least_loaded_shards(
    df: DataFrame, loads: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Assign rows to the least loaded shards by water-filling. Return the assigned rows and the updated loads."""
    total_size = df.agg(F.sum("size")).first()[0] or 0
    target_load = (
        (total_size + np.cumsum(np.sort(loads))) / np.arange(1, len(loads) + 1)
    ).min()
    end_offsets = np.cumsum(np.maximum(target_load - loads, 0)).tolist()
    midpoint = col("position") + col("size") / 2
    shard = least(
        F.size(F.filter(lit(end_offsets), lambda end: end <= midpoint)),
        lit(len(loads) - 1),
    )
    offsets_df = with_offsets(df, "position", col("size"), key=["doc_id"])
    assigned_df = materialize(
        offsets_df.withColumn("shard", shard).drop("position"), "shards"
    )
    added_loads = dict(assigned_df.groupBy("shard").sum("size").collect())
    return assigned_df, loads + [
        added_loads.get(shard_id, 0) for shard_id in range(len(loads))
    ]


def _propagate_labels(
    labels_df: DataFrame,
    edges_df: DataFrame,
    loads: np.ndarray,
    load_bounds: tuple[float, float],
    max_iterations: int,
) -> tuple[DataFrame, np.ndarray]:
    hot_keys = HotKeys.of_rows(edges_df, "neighbour")
    stalled_iterations = 0
    for iteration in range(max_iterations):
        proposals_df = materialize(
            _propose_moves(
                labels_df,
                edges_df,
                hot_keys,
                iteration,
                max(1, _NUM_MOVE_GROUPS // len(loads) ** 2),
            ),
            "wishes",
        )
        candidate_groups = (
            proposals_df.filter("restless")
            .groupBy(_MOVE_GROUP_KEYS)
            .agg(*sum_columns("size"))
            .collect()
        )
        move_groups = [group for group in candidate_groups if group.target is not None]
        rejected, loads = _reject_unbalanced_moves(move_groups, loads, *load_bounds)
        log.info(
            "Iteration %d moves %d of %d lots",
            iteration,
            len(move_groups) - len(rejected),
            len(move_groups),
        )
        if rejected:
            rejected_table = pa.Table.from_pylist(
                [
                    {
                        **{name: group[name] for name in _MOVE_GROUP_KEYS},
                        "refused": True,
                    }
                    for group in rejected
                ]
            )
            flagged_df = proposals_df.join(
                broadcast(labels_df.sparkSession.createDataFrame(rejected_table)),
                _MOVE_GROUP_KEYS,
                "left",
            )
            proposals_df = flagged_df.withColumn(
                "target", when(col("refused").isNull(), col("target"))
            )
        labels_df = proposals_df.selectExpr(
            "doc_id", "size", "nvl(target, shard) AS shard"
        )
        stalled_iterations = (
            stalled_iterations + 1 if len(rejected) == len(move_groups) else 0
        )
        if not candidate_groups or stalled_iterations == 2:
            break
    return labels_df, loads


def _propose_moves(
    labels_df: DataFrame,
    edges_df: DataFrame,
    hot_keys: HotKeys,
    iteration: int,
    num_buckets: int,
) -> DataFrame:
    """Return each document with its proposed ``target`` shard, if any.

    ``restless`` is true if another shard holds more of the document's neighbours than its current one. Two neighbours
    that move to each other's shard would only swap. To prevent this, the target must hold a neighbour with a smaller
    id on even iterations, or a larger id on odd ones.
    """
    is_leader = (
        col("neighbour") > col("doc_id")
        if iteration % 2
        else col("neighbour") < col("doc_id")
    )
    neighbours_df = salted_join(
        edges_df,
        labels_df.selectExpr("doc_id AS neighbour", "shard"),
        "neighbour",
        hot=hot_keys,
    )
    votes_df = neighbours_df.select(
        "doc_id", "shard", is_leader.alias("leads")
    ).unionByName(labels_df, allowMissingColumns=True)
    vote_counts_df = votes_df.groupBy("doc_id", "shard").agg(
        count("leads").alias("votes"),
        bool_or("leads").alias("leads"),
        F.max("size").alias("size"),
    )
    is_current_shard = col("size").isNotNull()
    candidate = struct("votes", xxhash64("doc_id", "shard", lit(iteration)), "shard")
    candidates_df = vote_counts_df.groupBy("doc_id").agg(
        F.max("size").alias("size"),
        F.max(when(is_current_shard, candidate)).alias("home"),
        F.max(when(~is_current_shard & col("leads"), candidate)).alias("best"),
        F.max("votes").alias("most"),
    )
    gain = col("best.votes") - col("home.votes")
    return candidates_df.filter(is_current_shard).select(
        "doc_id",
        "size",
        "home.shard",
        when(gain > 0, col("best.shard")).alias("target"),
        when(gain > 0, floor(F.log(4.0, gain / col("size")))).alias("worth"),
        pmod(xxhash64("doc_id", lit(iteration)), lit(num_buckets)).alias("lot"),
        (col("most") > col("home.votes")).alias("restless"),
    )


def _reject_unbalanced_moves(
    move_groups: list[Row], loads: np.ndarray, min_load: float, max_load: float
) -> tuple[set[Row], np.ndarray]:
    """Apply all move groups so that opposite moves offset each other, then roll back those with the lowest gain.

    Stops once no shard is further outside its bounds than before. Returns the rejected groups and the updated loads.
    """
    min_load = np.minimum(min_load, loads)
    max_load = np.maximum(max_load, loads)
    loads = loads.copy()
    incoming = defaultdict(list)
    outgoing = defaultdict(list)
    rejected = set()
    for group in sorted(
        move_groups,
        key=lambda group: (-group.worth, group.lot, group.shard, group.target),
    ):
        incoming[group.target].append(group)
        outgoing[group.shard].append(group)
        loads[group.shard] -= group.size
        loads[group.target] += group.size
    while (excess := np.maximum(loads - max_load, min_load - loads)).max() > 0:
        shard = excess.argmax()
        group = (incoming if loads[shard] > max_load[shard] else outgoing)[shard].pop()
        if group not in rejected:
            rejected.add(group)
            loads[group.shard] += group.size
            loads[group.target] -= group.size
    return rejected, loads
