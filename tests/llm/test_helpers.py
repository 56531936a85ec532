"""Tests for shared operator helpers: connected components, offsets and tiled search."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from sectorpulse.llm.components import MAX_TASK_LINKS, label_components
from sectorpulse.llm.offsets import with_offsets
from sectorpulse.llm.tiles import Side, search_tiles
from tests.compare import assert_rows, collect_rows
from tests.llm.builders import find_reference_components


@pytest.mark.parametrize("task_links", ["10", "1000"])
def test_single_task_and_join_based_components_match_reference(
    spark, settings, task_links
):
    settings({MAX_TASK_LINKS: task_links})
    rng = random.Random(1)
    edges = [tuple(rng.sample(range(-100, 100), 2)) for _ in range(90)] + [
        (500, leaf) for leaf in range(300, 340)
    ]
    expected = find_reference_components(
        {node for edge in edges for node in edge}, edges
    )
    assert (
        dict(label_components(spark.createDataFrame(edges, "a long, b long")).collect())
        == expected
    )


def test_offsets_are_contiguous_and_independent_of_partitioning(spark):
    def compute_offsets(session):
        df = session.range(400).selectExpr(
            "id", "if(id % 3 = 0, 0, id % 7) AS kind", "1 + id % 5 AS size"
        )
        return with_offsets(df, "position", col("size"), key=["id"], within=["kind"])

    rows = collect_rows(compute_offsets(spark))
    next_offsets = Counter()
    for row in sorted(rows, key=lambda row: row["position"]):
        assert row["position"] == next_offsets[row["kind"]]
        next_offsets[row["kind"]] += row["size"]
    single_partition_session = spark.newSession()
    single_partition_session.conf.set("spark.sql.shuffle.partitions", "1")
    assert_rows(compute_offsets(single_partition_session), rows)


def test_tiles_have_bounded_size_and_cover_each_pair_once(spark):
    df = spark.range(300).selectExpr("id", "if(id < 100, 0, id) AS key")
    schema = pa.schema(
        [("seekers", pa.list_(pa.int64())), ("targets", pa.list_(pa.int64()))]
    )

    def emit_tile_ids(queries, targets):
        yield [[queries["id"].to_pylist()], [targets["id"].to_pylist()]]

    side = Side.of(df, "key", "id", 20)
    tiles = search_tiles(side, side, "key", emit_tile_ids, schema).collect()
    pair_counts = Counter(
        (a, b) for queries, targets in tiles for a in queries for b in targets
    )
    assert len(pair_counts) == pair_counts.total() == 100 * 100 + 200
    assert max(len(ids) for tile in tiles for ids in tile) <= 35
