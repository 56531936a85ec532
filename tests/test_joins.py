"""Test that salted joins match plain joins and that broadcasting depends on the measured input size."""

import pytest
from pyspark.sql.functions import spark_partition_id

from sectorpulse.operators.joins import (
    HotKeys,
    broadcast_if_small,
    many_to_many_join,
    salted_join,
)
from sectorpulse.session import MAX_BROADCAST_BYTES
from tests.compare import assert_rows, get_physical_plan, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    rows = (
        [("hot", 0)] * 300
        + [("warm", n) for n in range(30)]
        + [(str(n), n) for n in range(40)]
        + [(None, 0)] * 50
    )
    return spark.createDataFrame(rows, "id string, value int")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("7", 3), ("absent", 4), (None, 5)],
        "id string, label int",
    )
    assert_rows(
        salted_join(skewed, lookup_df, "id", how),
        collect_rows(skewed.join(lookup_df, "id", how)),
    )


def test_many_to_many_join_matches_plain_join(spark, skewed):
    right_df = spark.createDataFrame(
        [(key, n) for key in ("hot", "7", None) for n in range(25)],
        "id string, label int",
    )
    assert_rows(
        many_to_many_join(skewed, right_df, "id"),
        collect_rows(skewed.join(right_df, "id")),
    )


def test_salt_bucket_count_scales_with_hot_key_row_count(skewed):
    assert dict(HotKeys.of_rows(skewed, "id").parts.collect()) == {"hot": 30, "warm": 3}


def test_hot_key_and_salt_bucket_counts_are_not_capped(spark):
    df = spark.range(110_000).selectExpr("if(id < 60000, id % 1500, -1) AS key", "id")
    max_salt_by_key = dict(
        HotKeys.of_rows(df, "key")
        .split(df, "key", "part")
        .groupBy("key")
        .max("part")
        .collect()
    )
    assert len(max_salt_by_key) == 1501 and min(max_salt_by_key.values()) > 0
    assert max_salt_by_key[-1] > 4900


def test_salted_join_spreads_hot_key_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(3000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id AS value")
    joined_df = salted_join(df, spark.range(3000).toDF("key"), "key")
    partition_sizes = [
        row["count"]
        for row in collect_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 3000
    assert max(partition_sizes) < 500


@pytest.mark.parametrize(("max_bytes", "broadcast"), [(10**6, True), (10**4, False)])
def test_broadcast_if_small_respects_size_threshold(
    spark, skewed, max_bytes, broadcast
):
    spark.conf.set(MAX_BROADCAST_BYTES, max_bytes)
    lookup_df = spark.range(10).selectExpr(
        "string(id) AS id", "repeat('x', 5000) AS text"
    )
    assert (
        "BroadcastHashJoin"
        in get_physical_plan(skewed.join(broadcast_if_small(lookup_df), "id"))
    ) == broadcast
