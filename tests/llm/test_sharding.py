"""Tests that sharding produces balanced shards, contiguous slots and a low edge cut."""

import random
import zlib
from collections import Counter, defaultdict

from sectorpulse.llm.queries import document_shards
from sectorpulse.llm.sharding import assign_shards
from tests.compare import assert_rows, collect_rows
from tests.llm.builders import (
    make_documents_df,
    read_table_rows,
    with_conflicting_columns,
)


def shard(spark, doc_sizes, edges, num_shards, **options):
    docs_df = with_conflicting_columns(
        spark.createDataFrame(doc_sizes, "doc_id long, size long")
    )
    return assign_shards(
        docs_df, spark.createDataFrame(edges, "a long, b long"), num_shards, **options
    )


def get_shard_sizes(rows: list[dict]) -> list[int]:
    """Return the total size of each non-empty shard, after asserting that its slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
        shard_sizes[row["shard"]] += row["size"] or 0
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return [shard_sizes[shard_id] for shard_id in sorted(shard_sizes)]


def compute_edge_cut_ratio(rows: list[dict], edges: list[tuple]) -> float:
    shard_by_doc = {row["doc_id"]: row["shard"] for row in rows}
    return sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges) / len(edges)


def test_sample_shards_are_balanced_and_colocate_duplicate_texts(spark, training_data):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(training_data, "documents")
    }
    rows = collect_rows(document_shards(spark, training_data))
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in rows
    ) == sorted(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    shard_sizes = get_shard_sizes(rows)
    assert len(shard_sizes) == 24 and max(shard_sizes) < 1.01 * min(shard_sizes)
    assert len({(texts[row["doc_id"]], row["shard"]) for row in rows}) == len(
        set(texts.values())
    )


def test_colocates_communities_without_isolated_documents_to_rebalance(spark):
    rng = random.Random(0)
    edges = [
        (node, node % 100 + 100 * ((node // 100 + rng.randint(1, 19)) % 20))
        for node in [*range(2000)] * 4
    ]
    rows = collect_rows(
        shard(spark, [(node, 10) for node in range(2000)], edges, 4, max_iterations=6)
    )
    assert all(4900 <= size <= 5100 for size in get_shard_sizes(rows))
    assert compute_edge_cut_ratio(rows, edges) < 0.15


def test_oversized_component_fills_one_shard_and_is_split(spark, as_if_large):
    star_edges = [(0, leaf) for leaf in range(1, 1000)]
    pair_edges = [(node, node + 1) for node in range(1000, 1400, 2)]
    rows = collect_rows(
        shard(spark, [(node, 10) for node in range(3000)], star_edges + pair_edges, 6)
    )
    assert all(4980 <= size <= 5020 for size in get_shard_sizes(rows))
    assert compute_edge_cut_ratio(rows, star_edges) < 0.6
    assert compute_edge_cut_ratio(rows, pair_edges) == 0


def test_assigns_all_edge_case_rows_deterministically(spark):
    doc_sizes = [(1, 5), (1, 5), (2, None), (None, 7), (None, 7), (3, 0), (4, 10**12)]
    edges = [(1, 2), (2, 1), (1, 1), (3, 99), (None, 4)]
    rows = collect_rows(shard(spark, doc_sizes, edges, 3))
    assert Counter((row["doc_id"], row["size"]) for row in rows) == Counter(doc_sizes)
    assert get_shard_sizes(rows) and {row["row"] for row in rows} == {"extra"}
    assert_rows(shard(spark, doc_sizes[::-1], edges, 3), rows)


def test_treats_null_text_as_empty_and_handles_empty_table(spark, tmp_path):
    make_documents_df(spark, [(1, None), (2, "")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(
        row[:3] for row in document_shards(spark, str(tmp_path)).collect()
    ) == [(1, 8, 0), (2, 8, 0)]
    assert shard(spark, [], [], 3).collect() == []
