"""Join helpers that guard against oversized broadcasts and data skew."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from sectorpulse.scratch import materialize
from sectorpulse.session import HOT_KEY_ROWS, MAX_BROADCAST_BYTES, limit

# Hash table overhead per row and per field, in addition to the size of the values as text.
_ROW_OVERHEAD_BYTES = 48
_FIELD_OVERHEAD_BYTES = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast limit. Triggers a Spark job."""
    text = concat_ws("", *(col(name).cast("string") for name in df.columns))
    row_bytes = (
        octet_length(text)
        + _ROW_OVERHEAD_BYTES
        + _FIELD_OVERHEAD_BYTES * len(df.columns)
    )
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= limit(df.sparkSession, MAX_BROADCAST_BYTES)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the broadcast limit; otherwise leave it to a regular shuffle join."""
    return broadcast(df) if fits_broadcast(df) else df


@dataclass(frozen=True)
class HotKeys:
    """Join keys with too many rows for one task. ``parts`` holds their salt bucket counts, or is None without skew."""

    parts: DataFrame | None

    @classmethod
    def of_rows(
        cls, df: DataFrame, key: str, rows_per_bucket: int | None = None
    ) -> "HotKeys":
        """Detect hot keys by counting the rows per key in ``df``."""
        return cls.of_counts(df.groupBy(key).count(), key, "count", rows_per_bucket)

    @classmethod
    def of_counts(
        cls,
        counts: DataFrame,
        key: str,
        count_column: str,
        rows_per_bucket: int | None = None,
    ) -> "HotKeys":
        """Detect hot keys from precomputed row counts per key."""
        rows_per_bucket = rows_per_bucket or limit(counts.sparkSession, HOT_KEY_ROWS)
        hot_counts = counts.filter(
            col(key).isNotNull() & (col(count_column) > rows_per_bucket)
        )
        num_buckets = ceil(col(count_column) / rows_per_bucket).cast("int")
        bucket_counts = materialize(
            hot_counts.select(col(key).alias("key"), num_buckets.alias("parts")),
            "hot-keys",
        )
        return cls(
            None if bucket_counts.isEmpty() else broadcast_if_small(bucket_counts)
        )

    def split(
        self, df: DataFrame, key: str, salt_column: str, by: str | None = None
    ) -> DataFrame:
        """Assign each row of a hot key to a salt bucket. If ``by`` is given, equal values of it share a bucket.

        The salt is deterministic, so a retried task assigns the same buckets. Without ``by``, the hash includes the
        partition id to spread exact duplicates.
        """
        salt_hash = (
            xxhash64(by, key) if by else F.hash(spark_partition_id(), *df.columns)
        )
        return self._salted(
            df.withColumn(salt_column, salt_hash),
            key,
            salt_column,
            pmod(salt_column, "_parts").cast("int"),
        )

    def repeat(self, df: DataFrame, key: str, salt_column: str) -> DataFrame:
        """Replicate each row of a hot key across all of its salt buckets."""
        return self._salted(
            df, key, salt_column, explode(sequence(lit(0), col("_parts") - 1))
        )

    def _salted(
        self, df: DataFrame, key: str, salt_column: str, salt_expr: Column
    ) -> DataFrame:
        if self.parts is None:
            return df.withColumn(salt_column, lit(0))
        with_bucket_counts = df.join(
            self.parts.toDF(key, "_parts"), key, "left"
        ).fillna(1, ["_parts"])
        return with_bucket_counts.withColumn(salt_column, salt_expr).drop("_parts")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Inner or left join ``df`` to a ``lookup`` with few rows per key, salting hot keys to spread them across tasks.

    Spark's built-in skew handling can't split a join whose lookup side is the result of an aggregation, as most of
    ours are. The result is the same as for an unsalted join.
    """
    hot = hot or HotKeys.of_rows(df, key)
    if hot.parts is None:
        return df.join(lookup, key, how)
    return (
        hot.split(df, key, "_salt")
        .join(hot.repeat(lookup, key, "_salt"), [key, "_salt"], how)
        .drop("_salt")
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, key: str, also_on: Sequence[str] = ()
) -> DataFrame:
    """Inner join two DataFrames that may both be skewed on ``key``, salting each side's hot keys."""
    hot_left = HotKeys.of_rows(left, key)
    hot_right = HotKeys.of_rows(right, key)
    salt_columns = []
    if hot_left.parts is not None:
        salt_columns.append("_left_salt")
        left = hot_left.split(left, key, "_left_salt")
    if hot_right.parts is not None:
        salt_columns.append("_right_salt")
        left = hot_right.repeat(left, key, "_right_salt")
        right = hot_right.split(right, key, "_right_salt")
    if hot_left.parts is not None:
        right = hot_left.repeat(right, key, "_left_salt")
    return left.join(right, [key, *also_on, *salt_columns]).drop(*salt_columns)
