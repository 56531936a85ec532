"""Load raw lines into the partitioned stores, reconcile the loads, and compact the mention store."""

import datetime as dt
import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    make_date,
    substring,
    zeroifnull,
)

from sectorpulse.functions.dates import month_prefix, parse_time
from sectorpulse.functions.numbers import sum_columns
from sectorpulse.plans.warehouse import Warehouse
from sectorpulse.schemas import EVENT_ID, LINE_ID
from sectorpulse.scratch import materialize, scratch_scope
from sectorpulse.session import run_concurrently
from sectorpulse.sinks.store import BY_DAY, Store, with_partition_columns
from sectorpulse.sources.raw_feed import RawFeed, publication_month, published_in
from sectorpulse.sources.records import (
    KINDS,
    MENTIONS,
    FileKind,
    get_valid_records,
    validate_lines,
    rejected_lines,
    get_rejected_lines,
)

log = logging.getLogger(__name__)


class CompactionMismatchError(RuntimeError):
    """Raised when the row counts of the compacted store and its source differ."""


def load_lines(lines: DataFrame, kind: FileKind, warehouse: Warehouse) -> None:
    """Load numbered lines into the store for ``kind``, quarantining malformed or undated lines.

    Previously loaded lines are skipped, so the load is idempotent and resumable.
    """
    _load_validated_lines(
        materialize(validate_lines(lines, kind), "judged-lines"), kind, warehouse
    )


def load_events_and_mentions(
    get_lines: Callable[[FileKind], DataFrame], warehouse: Warehouse
) -> None:
    """Load event lines and mention lines concurrently."""
    _run_per_kind(warehouse, lambda kind: load_lines(get_lines(kind), kind, warehouse))


def load_month_files(
    feed: RawFeed, warehouse: Warehouse, *months: dt.date
) -> set[dt.date]:
    """Load the event and mention files published in the given months in a single pass.

    Returns the months that received records from an earlier month's files.
    """
    partition_stats = []
    _run_per_kind(
        warehouse,
        lambda kind: partition_stats.extend(
            _load_validated_lines(feed.judged(kind, months), kind, warehouse)
        ),
    )
    first_files = (
        (dt.date(row.year, row.month, 1), row.low.rpartition("/")[2])
        for row in partition_stats
    )
    return {
        month for month, first_file in first_files if first_file < month_prefix(month)
    }


def quarantine_lines(lines: DataFrame, kind: FileKind, warehouse: Warehouse) -> None:
    """Quarantine each invalid line exactly once, without loading the valid lines."""
    line_counts = lines.groupBy("file_path").count()
    warehouse.quarantine(kind).add(
        with_file_month(rejected_lines(lines, kind)), with_file_month(line_counts)
    )


def with_file_month(df: DataFrame) -> DataFrame:
    """Add the quarantine partition columns, year and month. Both are 0 if the file name contains no month."""
    file_month = publication_month()
    return df.withColumns(
        {
            "year": zeroifnull(F.year(file_month)),
            "month": zeroifnull(F.month(file_month)),
        }
    )


def log_quarantine_counts(warehouse: Warehouse, month: dt.date) -> None:
    """Log the number of quarantined lines from a month's files, by kind and reason."""
    for kind, reason, line_count in (
        warehouse.rejected_lines(month).groupBy("kind", "reason").count().collect()
    ):
        log.warning("%d lines of %s are in quarantine as %s", line_count, kind, reason)


def _load_validated_lines(
    validated_lines: DataFrame, kind: FileKind, warehouse: Warehouse
) -> list[Row]:
    if kind is MENTIONS:
        warehouse.record_layout()
    store, partition_stats = warehouse.store(kind), []
    records = with_partition_columns(
        get_valid_records(validated_lines, kind), kind, store.partitions
    )
    line_counts = with_partition_columns(
        validated_lines.groupBy("file_path", kind.date_field).count(),
        kind,
        store.partitions,
    )
    write_quarantine = partial(
        warehouse.quarantine(kind).add,
        with_file_month(get_rejected_lines(validated_lines, kind)),
    )
    run_concurrently(
        validated_lines.sparkSession,
        [
            lambda: partition_stats.extend(store.add(records, line_counts)),
            write_quarantine,
        ],
    )
    return partition_stats


def _run_per_kind(warehouse: Warehouse, load: Callable[[FileKind], None]) -> None:
    def load_with_cleanup(kind: FileKind) -> None:
        with scratch_scope():
            load(kind)

    run_concurrently(
        warehouse.spark, [partial(load_with_cleanup, kind) for kind in KINDS]
    )


def reconcile_month(feed: RawFeed, warehouse: Warehouse, month: dt.date) -> DataFrame:
    """Reconcile the ``landed``, ``stored`` and ``quarantined`` line counts for each of a month's files.

    Lines are matched by line ID, so a ``lost`` line and a ``surplus`` duplicate of another don't cancel out. Both
    counts are 0 after a complete load. Only the day partitions that the lines belong to are scanned.
    """
    locations = ("landed", "stored", "quarantined")

    def reconcile_kind(kind: FileKind) -> DataFrame:
        landed_lines = feed.judged(kind, [month])
        day_partitions = (
            with_partition_columns(landed_lines, kind, BY_DAY)
            .select(*BY_DAY)
            .distinct()
            .collect()
        )
        location_dfs = (
            landed_lines,
            warehouse.store(kind).read_partitions(day_partitions),
            warehouse.quarantine(kind).read(month),
        )
        tagged_dfs = (
            published_in(df, month).select(*LINE_ID, lit(location).alias("place"))
            for location, df in zip(locations, location_dfs, strict=True)
        )
        counts_by_line = (
            reduce(DataFrame.union, tagged_dfs)
            .groupBy(*LINE_ID)
            .agg(
                *(
                    count_if(col("place") == location).alias(location)
                    for location in locations
                )
            )
        )
        return counts_by_line.groupBy(lit(kind.folder).alias("kind"), "file_path").agg(
            *sum_columns(*locations),
            expr("sum(greatest(landed - stored - quarantined, 0)) AS lost"),
            expr("sum(greatest(stored + quarantined - landed, 0)) AS surplus"),
        )

    return reduce(DataFrame.union, map(reconcile_kind, KINDS))


def summarize_partitions(store: Store, *extra_aggs: Column) -> DataFrame:
    """Return the row count, distinct event count and any extra aggregates for each partition of a store."""
    return (
        store.read()
        .groupBy(*store.partitions)
        .agg(
            count("*").alias("row_count"),
            count_distinct(EVENT_ID).alias("events"),
            *extra_aggs,
        )
    )


def compact_mentions(warehouse: Warehouse, month: dt.date | None = None) -> DataFrame:
    """Compact the minute-partitioned mention store, or one month of it, into day partitions with fewer files.

    The source is not modified and a rerun copies only missing rows, so an interruption loses no data. Returns a
    summary of each day after validating that its source and target row counts match.
    """
    source_mentions = warehouse.store(MENTIONS).read(month)
    target_store = warehouse.daily_mentions()
    target_store.add(source_mentions)
    compacted_mentions = target_store.read(month)
    _validate_row_counts(source_mentions, compacted_mentions)

    # Pre-aggregate by minute and file to reduce the shuffle for the two distinct counts.
    minute_stats = compacted_mentions.groupBy(
        *BY_DAY, substring("mentiontimedate", 9, 4).alias("minute"), "data_file"
    ).agg(
        count("*").alias("row_count"),
        F.min(parse_time("mentiontimedate")).alias("first_mention"),
        F.max(parse_time("mentiontimedate")).alias("last_mention"),
    )
    return minute_stats.groupBy(make_date(*BY_DAY).alias("day")).agg(
        F.sum("row_count").alias("row_count"),
        count_distinct("minute").alias("minute_partitions"),
        F.min("first_mention").alias("first_mention"),
        F.max("last_mention").alias("last_mention"),
        count_distinct("data_file").alias("file_count"),
    )


def _validate_row_counts(source: DataFrame, target: DataFrame) -> None:
    signed_rows = source.select(*BY_DAY, lit(-1).alias("sign")).union(
        target.select(*BY_DAY, lit(1))
    )
    mismatch = (
        signed_rows.groupBy(*BY_DAY)
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus != 0")
        .first()
    )
    if mismatch:
        year, month, day, count_diff = mismatch
        raise CompactionMismatchError(
            f"The copy of {dt.date(year, month, day)} is off by {count_diff:+d} rows"
        )
