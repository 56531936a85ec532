"""Cluster near-duplicate texts using MinHash LSH with tensored banding, verifying every edge on the full shingle sets.

Identical shingle sets are deduplicated into one node. Two nodes share an LSH table key if they share both a first and
a second half key, so nodes are shuffled by first half key and tasks match the second half keys. Buckets are never
capped or expanded into all pairs:

1. Verify each node against the pivots it shares the most tables with. This connects even huge groups in linear time.
2. In buckets that still have several components, compare the nodes outside the largest one (``outsiders``) with all
   nodes that share a key, using bitmaps in bounded tiles. Verify their nearest candidates, raising the limit on each
   pass until all have been checked.

The resulting components are the same as from verifying every pair that shares a key. Joins with potentially hot keys
have both sides materialized, so Spark can split skewed partitions based on their measured sizes.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    expr,
    first,
    max_by,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from sectorpulse.llm.batches import (
    select_document_texts,
    map_batches,
    slice_by_bytes,
    text_or_empty,
)
from sectorpulse.llm.components import label_components
from sectorpulse.llm.shingles import (
    JaccardSimilarity,
    TensoredBands,
    fold_bitmap,
    build_parity_bitmap,
    parity_word_count,
)
from sectorpulse.llm.tiles import Side, search_tiles
from sectorpulse.operators.frames import top_n_per_group
from sectorpulse.operators.joins import broadcast_if_small
from sectorpulse.scratch import materialize

_MAX_CHUNK_BYTES = 2**22
_TILE_ROWS = 2048
_NUM_PIVOTS = 2
_FIRST_PARTNERS, _PARTNER_GROWTH = 4, 32

_SKETCH_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_shingles", pa.int64()),
        ("fingerprint", pa.binary()),
        ("halves", pa.list_(pa.int64())),
        ("parity", pa.binary()),
    ]
)
_EDGE_SCHEMA = pa.schema([("a", pa.int64()), ("b", pa.int64())])
_CANDIDATE_SCHEMA = _EDGE_SCHEMA.append(pa.field("distance", pa.int64()))


def near_duplicates(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-5,
    half_hashes: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Group documents whose shingles of ``words`` words have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (smallest id in its connected
    component) and ``kept`` (whether it has that id). The false negative rate is at most ``miss_rate`` for pairs at the
    threshold, and much lower for more similar pairs.

    A text shorter than the shingle size forms a single shingle. Rows with a null id or a null or blank text never
    match and are kept. Rows that share an id are treated as one document.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            f"Shingles need a word, and a threshold above 0 and up to 1; got {words} and {threshold}"
        )
    similarity = JaccardSimilarity(words, Fraction(str(threshold)))
    bands = TensoredBands.catching(threshold, miss_rate, half_hashes, seed)
    texts = select_document_texts(docs).withColumn("text", col("text").cast("binary"))
    sketches = materialize(
        map_batches(
            texts, partial(_compute_sketches, similarity, bands), _SKETCH_SCHEMA
        ),
        "sketches",
    )
    distinct_sketches = (
        sketches.dropna()
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("node"),
            *(first(name).alias(name) for name in ("n_shingles", "halves", "parity")),
        )
    )
    half_key_columns = {
        "firsts": F.slice("halves", 1, bands.size),
        "seconds": F.slice("halves", -bands.size, bands.size),
    }
    nodes = materialize(
        distinct_sketches.withColumns(half_key_columns).drop("halves"), "sets"
    )

    half_keys = _find_shared_half_keys(nodes)
    with_both_halves = (
        half_keys.groupBy("node")
        .agg((F.min("is_first") != F.max("is_first")).alias("both"))
        .filter("both")
    )
    candidate_ids = broadcast_if_small(
        materialize(with_both_halves.select("node"), "involved")
    )
    candidate_texts = materialize(
        texts.toDF("node", "text").join(candidate_ids, "node", "left_semi"),
        "candidate-texts",
    )
    labels = _cluster_similar_nodes(
        half_keys.join(candidate_ids, "node", "left_semi"),
        nodes,
        candidate_texts,
        similarity,
    )

    labelled = nodes.join(labels, "node", "left").selectExpr(
        "fingerprint", "nvl(component, node) AS component"
    )
    component = when(col("doc_id").isNotNull(), coalesce("component", "doc_id"))
    return sketches.join(materialize(labelled, "groups"), "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest id in each :func:`near_duplicates` component."""
    doc_status = (
        near_duplicates(docs, words, threshold)
        .dropna()
        .groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"), F.count("*").alias("copies"))
    )
    duplicates = materialize(
        doc_status.filter("NOT kept OR copies > 1").drop("copies"), "duplicates"
    )
    deduplicated = docs.join(broadcast_if_small(duplicates), "doc_id", "left_anti")
    repeated_ids = duplicates.filter("kept")
    if not repeated_ids.isEmpty():
        repeated_rows = docs.join(
            broadcast_if_small(repeated_ids), "doc_id", "left_semi"
        )
        canonical_rows = repeated_rows.groupBy("doc_id").agg(
            max_by(struct("*"), text_or_empty(col("text"))).alias("row")
        )
        deduplicated = deduplicated.union(canonical_rows.select("row.*"))
    return docs.limit(0).unionByName(deduplicated)


def _compute_sketches(
    similarity: JaccardSimilarity,
    bands: TensoredBands,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    def sketch_text(text: bytes) -> tuple:
        if not len(hashes := similarity.hashes(text)):
            return 0, None, None, None
        return (
            len(hashes),
            xxh3_128_digest(hashes),
            bands.halves(hashes),
            build_parity_bitmap(hashes),
        )

    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], _MAX_CHUNK_BYTES):
            yield [
                batch["doc_id"][chunk],
                *zip(*map(sketch_text, batch["text"][chunk].to_pylist()), strict=True),
            ]


def _find_shared_half_keys(nodes: DataFrame) -> DataFrame:
    """Return a row per ``node`` and shared ``half`` key, with the smallest node that has the key as ``pivot``."""
    half_keys = nodes.selectExpr(
        "node", "stack(2, true, firsts, false, seconds) AS (is_first, halves)"
    ).select("node", "is_first", explode("halves").alias("half"))
    node_ranges = half_keys.groupBy("half").agg(
        F.min("node").alias("pivot"), F.max("node").alias("last")
    )
    shared_keys = materialize(
        node_ranges.filter("pivot != last").drop("last"), "shared-halves"
    )
    return materialize(half_keys.join(shared_keys, "half"), "holders")


def _cluster_similar_nodes(
    half_keys: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Return the ``component`` of each ``node`` that shares an LSH table key with a similar node."""

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        text_pairs = (
            pairs.select("a", "b")
            .join(texts.toDF("b", "other"), "b")
            .join(texts.toDF("a", "text"), "a")
        )
        return map_batches(
            text_pairs, partial(_verify_candidates, similarity), _EDGE_SCHEMA
        )

    pivot_pairs = (
        half_keys.filter("node != pivot")
        .groupBy(col("node").alias("a"), col("pivot").alias("b"))
        .agg(expr("count_if(is_first) * count_if(NOT is_first) AS tables"))
    )
    top_pivot_pairs = top_n_per_group(
        pivot_pairs.filter("tables > 0"), ["a"], [desc("tables"), "b"], _NUM_PIVOTS
    )
    labels = label_components(verify_pairs(top_pivot_pairs))
    candidate_limit = _FIRST_PARTNERS
    members = _find_unresolved_members(
        half_keys.filter("is_first").withColumnRenamed("half", "bucket"), labels
    )

    # A passage shared by many texts creates a hot first half key. Split these buckets by full table key to reduce skew.
    is_hot_bucket = col("outsiders") > _TILE_ROWS
    if not members.filter(is_hot_bucket).isEmpty():
        keys = (
            members.filter(is_hot_bucket)
            .join(nodes, "node")
            .select("bucket", "node", explode("seconds").alias("second"))
        )
        rebucketed = keys.select(xxhash64("bucket", "second"), "node")
        members = _find_unresolved_members(
            members.filter(~is_hot_bucket).select("bucket", "node").union(rebucketed),
            labels,
        )

    while True:
        pairs = materialize(
            _find_nearest_candidates(members, nodes, similarity, candidate_limit),
            "candidates",
        )
        (max_rank,) = pairs.agg(F.max("position")).first()
        if max_rank:
            labels = label_components(labels.toDF("a", "b").union(verify_pairs(pairs)))
        if (max_rank or 0) < candidate_limit:
            return labels
        # Drop nodes outside the bucket's largest component once all their candidates have been checked.
        unfinished = pairs.filter(col("position") == candidate_limit).selectExpr(
            "a AS node", "true AS unfinished"
        )
        remaining = members.join(unfinished, "node", "left").filter(
            "component = largest OR unfinished"
        )
        members = _find_unresolved_members(remaining, labels)
        candidate_limit = candidate_limit * _PARTNER_GROWTH


def _find_unresolved_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the members of buckets that contain multiple components.

    Each row has the node's ``component``, the bucket's ``largest`` component and the number of nodes outside that
    component (``outsiders``).
    """
    joined = members.select("bucket", "node").join(labels, "node", "left")
    labelled = materialize(
        joined.withColumn("component", coalesce("component", "node")), "labelled"
    )
    component_stats = labelled.groupBy("bucket", "component").agg(
        F.count("*").alias("size"), bit_xor(xxhash64("node")).alias("membership")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(struct("size", "component"))["component"].alias("largest"),
        (F.sum("size") - F.max("size")).alias("outsiders"),
        bit_xor("membership").alias("membership"),
    )
    # Many buckets contain the same set of nodes, so deduplicate them by membership.
    by_membership = bucket_stats.filter("outsiders > 0").groupBy(
        "largest", "outsiders", "membership"
    )
    unresolved_buckets = materialize(
        by_membership.agg(F.min("bucket").alias("bucket")).drop("membership"),
        "mixed-buckets",
    )
    return materialize(labelled.join(unresolved_buckets, "bucket"), "unsettled")


def _find_nearest_candidates(
    members: DataFrame, nodes: DataFrame, similarity: JaccardSimilarity, count: int
) -> DataFrame:
    """Return up to ``count`` nearest candidates ``b`` for each node ``a`` outside its bucket's largest component.

    Candidates must belong to a different component and pass the bitmap prefilter.
    """

    def build_side(rows: DataFrame) -> Side:
        with_sketches = rows.join(
            nodes.select("node", "n_shingles", "seconds", "parity"), "node"
        )
        return Side.of(rows, "bucket", "node", _TILE_ROWS)._replace(
            rows=with_sketches.drop("largest", "outsiders")
        )

    prefilter = partial(_prefilter_candidates, similarity.threshold, count)
    candidates = search_tiles(
        build_side(members.filter("component != largest")),
        build_side(members),
        "bucket",
        prefilter,
        _CANDIDATE_SCHEMA,
    )
    return top_n_per_group(candidates.distinct(), ["a"], ["distance", "b"], count)


def _prefilter_candidates(
    threshold: Fraction, count: int, outsiders: pa.Table, members: pa.Table
) -> Iterator[list]:
    nodes, components, sizes = (
        members[name].to_numpy() for name in ("node", "component", "n_shingles")
    )
    second_keys = (
        pc.list_flatten(members["seconds"]).to_numpy().reshape(len(members), -1)
    )
    max_distance_ratio = float((1 - threshold) / (1 + threshold)) + 1e-12
    bitmaps_by_width, candidates = {}, []
    for query in outsiders.to_pylist():
        match_idx = np.flatnonzero(
            (second_keys == query["seconds"]).any(axis=1)
            & (components != query["component"])
        )
        if not len(match_idx):
            continue
        size = query["n_shingles"]
        # Any set large enough to meet the threshold has a bitmap of at least this width.
        width = parity_word_count(math.ceil(threshold * size))
        if width not in bitmaps_by_width:
            bitmaps_by_width[width] = np.array(
                [fold_bitmap(bitmap, width) for bitmap in members["parity"].to_pylist()]
            )
        hamming = np.bitwise_count(
            bitmaps_by_width[width][match_idx] ^ fold_bitmap(query["parity"], width)
        ).sum(axis=1, dtype=np.int64)
        distance = np.maximum(hamming, np.abs(sizes[match_idx] - size))
        eligible_idx = np.flatnonzero(
            distance <= max_distance_ratio * (sizes[match_idx] + size)
        )
        nearest_idx = eligible_idx[
            np.argsort(distance[eligible_idx], kind="stable")[:count]
        ]
        candidates += [
            (query["node"], nodes[match_idx[idx]], distance[idx]) for idx in nearest_idx
        ]
    if candidates:
        yield list(np.array(candidates, np.int64).T)


def _verify_candidates(
    similarity: JaccardSimilarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in batches:
        is_similar = []
        previous_text = None
        shingles = set()
        for text, other_text in zip(batch["text"], batch["other"], strict=True):
            if text != previous_text:
                previous_text = text
                shingles = similarity.shingles(text.as_py())
            is_similar.append(
                similarity.holds(shingles, similarity.shingles(other_text.as_py()))
            )
        yield batch.select(["a", "b"]).filter(pa.array(is_similar, pa.bool_())).columns
