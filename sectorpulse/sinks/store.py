"""Append-only, partitioned Parquet stores for the feed's records.

Rows are keyed by source file and line number. A load appends only rows that are not already stored, so retries,
partial loads and late-arriving records are all handled as appends and no partition is ever rewritten.
Concurrent writers are not supported.
"""

import datetime as dt
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    substr,
    substring,
    when,
)

from sectorpulse import filesystem
from sectorpulse.operators.frames import (
    conform_to_schema,
    empty,
    pack_fields,
    unpack_fields,
)
from sectorpulse.schemas import LINE_ID, Schema, to_ddl
from sectorpulse.session import HOT_KEY_ROWS, limit
from sectorpulse.sinks.parquet import write_parquet
from sectorpulse.sources.records import REJECTED_LINE, FileKind

BY_MONTH = ("year", "month")
BY_DAY = (*BY_MONTH, "day")
BY_MINUTE = (*BY_DAY, "hour", "minute")

_MIN_WRITE_TASKS = 32

# Start and length of each time part within yyyyMMddHHmmss.
_TIME_PARTS = {
    "year": (1, 4),
    "month": (5, 2),
    "day": (7, 2),
    "hour": (9, 2),
    "minute": (11, 2),
}

# An event's year field can differ from its date, so rename it to avoid a collision with the partition column.
_COLUMN_RENAMES = {"year": "reported_year"}


@dataclass(frozen=True)
class Store:
    """A Parquet dataset with a fixed schema, partitioned :data:`BY_MONTH`, :data:`BY_DAY` or :data:`BY_MINUTE`.

    Large loads pack ``text_fields`` into a single string for the shuffle. They are still stored as separate columns.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partitions: Sequence[str]
    text_fields: Sequence[str] = ()

    def read(self, month: dt.date | None = None) -> DataFrame:
        """Read all rows, or one month without listing the others. Each row includes its ``data_file`` path."""
        if month is None:
            return self.read_partitions([()])
        rows = self.read_partitions([(month.year, month.month)])
        return rows.filter((col("year") == month.year) & (col("month") == month.month))

    def read_since(self, month: dt.date) -> DataFrame:
        """Read rows from ``month`` onward without listing the files of earlier years."""
        names = filesystem.list_names(self.spark, self.path)
        years = [
            int(name.removeprefix("year="))
            for name in names
            if name.startswith("year=")
        ]
        rows = self.read_partitions([(year,) for year in years if year >= month.year])
        return rows.filter((col("year") > month.year) | (col("month") >= month.month))

    def read_partitions(self, prefixes: Iterable[tuple]) -> DataFrame:
        """Read the partitions that match the given leading partition values."""
        paths = [f"{self.path}/{self.partition_name(prefix)}" for prefix in prefixes]
        existing_paths = [path for path in paths if filesystem.exists(self.spark, path)]
        if not existing_paths:
            return empty(self.spark, {**self.schema, "data_file": "string"})
        df = (
            self.spark.read.schema(to_ddl(self.schema))
            .option("basePath", self.path)
            .parquet(*existing_paths)
        )
        return df.selectExpr(*self.schema, "_metadata.file_path AS data_file")

    def partition_name(self, prefix: tuple) -> str:
        """Return the path, relative to the store, for the given leading partition values."""
        return "/".join(map("{}={}".format, self.partitions, prefix))

    def add(self, rows: DataFrame, counts: DataFrame | None = None) -> list[Row]:
        """Append ``rows``, skipping any whose file path and line number are already stored.

        The write is planned from the row ``count`` per ``file_path`` and partition. If the rows are expensive to
        compute, pass the ``counts`` of a cheaper superset. Returns one row per ``year`` and ``month`` covered, with
        its minimum (``low``) and maximum (``high``) file path.
        """
        month_stats = self._census(
            rows.groupBy("file_path", *self.partitions).count()
            if counts is None
            else counts
        )
        if not month_stats:
            return month_stats
        existing_keys = self._lines_like(month_stats)
        new_rows = (
            rows
            if existing_keys.isEmpty()
            else rows.join(existing_keys, list(LINE_ID), "left_anti")
        )
        write_parquet(
            self._dealt_out(conform_to_schema(new_rows, self.schema), month_stats),
            self.path,
            self.partitions,
            mode="append",
        )
        return month_stats

    def _dealt_out(self, rows: DataFrame, month_stats: list[Row]) -> DataFrame:
        """Repartition for writing so that small partitions get one file each and large ones are split evenly."""
        salted = rows.withColumn("salt", self._salt(month_stats))
        key = (*self.partitions, "salt")
        num_tasks = min(self.spark.sparkContext.defaultParallelism, _MIN_WRITE_TASKS)
        # Opening a file has a fixed cost regardless of row count, so a small load must not be coalesced into one task.
        if sum(row.records for row in month_stats) <= num_tasks * limit(
            self.spark, HOT_KEY_ROWS
        ):
            return salted.repartition(num_tasks, *key).drop("salt")
        return self._rebalanced(salted, key, month_stats).select(*self.schema)

    def _rebalanced(
        self, rows: DataFrame, key: Sequence[str], month_stats: list[Row]
    ) -> DataFrame:
        """Rebalance the salted rows of a large load so that the task count scales with the data size."""
        if not self.text_fields:
            return rows.hint("rebalance", *key)
        # Tasks are sized by compressed bytes. Strip the common path prefix, which compresses away but fills memory.
        path_prefix = commonprefix(
            [path or "" for row in month_stats for path in (row.low, row.high)]
        )
        path_suffix = substr("file_path", lit(len(path_prefix) + 1))
        packed_rows = pack_fields(
            rows.withColumn("file_path", path_suffix), self.text_fields
        )
        # The writer requires this order. Sort while the rows are packed, or it would sort the wider unpacked rows.
        sorted_rows = (
            packed_rows.hint("rebalance", *key)
            .drop("salt")
            .sortWithinPartitions(*self.partitions)
        )
        return unpack_fields(sorted_rows, self.text_fields).withColumn(
            "file_path", concat(lit(path_prefix), "file_path")
        )

    def _census(self, counts: DataFrame) -> list[Row]:
        """Collect per-month load statistics: record count, file path range and largest partitions (``busiest``)."""
        partition_stats = counts.groupBy(*self.partitions).agg(
            F.sum("count").alias("records"),
            F.min("file_path").alias("low"),
            F.max("file_path").alias("high"),
        )
        partition_sizes = collect_list(
            struct("records", array(*self.partitions).alias("partition"))
        )
        month_stats = partition_stats.groupBy(*BY_MONTH).agg(
            F.sum("records").alias("records"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.slice(sort_array(partition_sizes, asc=False), 1, _MIN_WRITE_TASKS).alias(
                "busiest"
            ),
        )
        return month_stats.collect()

    def _lines_like(self, month_stats: list[Row]) -> DataFrame:
        """Read the stored line IDs that a load could duplicate: those within its months and file path range."""
        in_range = col("file_path").between(
            min(row.low for row in month_stats), max(row.high for row in month_stats)
        )
        return (
            self.read_partitions((row.year, row.month) for row in month_stats)
            .filter(in_range)
            .select(*LINE_ID)
        )

    def _salt(self, month_stats: list[Row]) -> Column:
        """Build a salt that splits skewed partitions by row count, since repetitive records compress enough to hide skew."""
        total_records = sum(row.records for row in month_stats)
        rows_per_bucket = max(
            math.ceil(total_records / _MIN_WRITE_TASKS), limit(self.spark, HOT_KEY_ROWS)
        )
        num_buckets = lit(1)
        for record_count, partition in (
            entry for row in month_stats for entry in row.busiest
        ):
            if record_count > rows_per_bucket:
                in_partition = array(*self.partitions) == lit(partition)
                num_buckets = when(
                    in_partition, math.ceil(record_count / rows_per_bucket)
                ).otherwise(num_buckets)
        return pmod(F.hash(*LINE_ID), num_buckets)


def create_record_store(
    spark: SparkSession, path: str, kind: FileKind, partitions: Sequence[str]
) -> Store:
    """Create a store for all fields of ``kind``, partitioned by record date."""
    fields = {
        _COLUMN_RENAMES.get(name, name): sql_type
        for name, sql_type in kind.schema.items()
    }
    text_fields = [name for name, sql_type in fields.items() if sql_type == "string"]
    return Store(
        spark,
        path,
        {**LINE_ID, **fields, **dict.fromkeys(partitions, "int")},
        partitions,
        text_fields,
    )


def create_quarantine_store(spark: SparkSession, path: str) -> Store:
    """Create a store for rejected lines, partitioned by source file month because their dates are unreliable."""
    return Store(
        spark, path, {**REJECTED_LINE, **dict.fromkeys(BY_MONTH, "int")}, BY_MONTH
    )


def with_partition_columns(
    records: DataFrame, kind: FileKind, partitions: Sequence[str]
) -> DataFrame:
    """Filter to records with a valid date and derive the partition columns from it."""
    partition_exprs = {
        name: substring(kind.date_field, *_TIME_PARTS[name]).try_cast("int")
        for name in partitions
    }
    return (
        records.filter(kind.day().isNotNull())
        .withColumnsRenamed(_COLUMN_RENAMES)
        .withColumns(partition_exprs)
    )
