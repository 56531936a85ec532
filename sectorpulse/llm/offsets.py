"""Compute row offsets with a distributed prefix sum, without shuffling a whole table or group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, xxhash64

_BUCKETS_PER_PARTITION = 2


def with_offsets(
    df: DataFrame,
    output_col: str,
    amount: Column,
    key: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the exclusive prefix sum of ``amount`` per group. The grouping columns ``within`` must not be null.

    Rows are ordered by a hash of their ``key``, so the leading hash bits split even a skewed group into balanced
    buckets, and the result doesn't depend on the number of buckets. ``df`` is scanned twice.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = (num_partitions * _BUCKETS_PER_PARTITION).bit_length()
    bucket_cols = [*within, "_run"]
    hashed_df = df.withColumns(
        {"_place": xxhash64(lit(output_col), *key), "_amount": amount.cast("bigint")}
    )
    bucketed_df = hashed_df.withColumn("_run", shiftright("_place", 64 - bucket_bits))
    bucket_totals_df = bucketed_df.groupBy(bucket_cols).agg(
        F.sum("_amount").alias("_amount")
    )
    bucket_offsets_df = bucket_totals_df.select(
        *bucket_cols, _exclusive_prefix_sum(within, ["_run"]).alias("_start")
    )
    offset = col("_start") + _exclusive_prefix_sum(
        bucket_cols, ["_place", *key, "_amount"]
    )
    return bucketed_df.join(bucket_offsets_df, bucket_cols).select(
        *df.columns, offset.alias(output_col)
    )


def _exclusive_prefix_sum(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("_amount").over(running_window) - col("_amount")
