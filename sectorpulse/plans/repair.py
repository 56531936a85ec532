"""Repair duplicate or missing rows left by interrupted or retried loads, rewriting only the affected partitions.

Repaired partitions are staged next to the store and then swapped in, and the originals are kept as a backup.
The store is unchanged until the swap begins, and an interrupted swap is completed by the next repair.
"""

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    format_string,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    when,
)

from sectorpulse import filesystem
from sectorpulse.functions.numbers import sum_columns
from sectorpulse.operators.frames import conform_to_schema
from sectorpulse.operators.joins import broadcast_if_small
from sectorpulse.plans.loading import with_file_month
from sectorpulse.plans.warehouse import Warehouse
from sectorpulse.schemas import LINE_ID
from sectorpulse.scratch import materialize
from sectorpulse.sinks.parquet import write_parquet
from sectorpulse.sinks.store import BY_DAY, Store, with_partition_columns
from sectorpulse.sources.raw_feed import RawFeed
from sectorpulse.sources.records import (
    KINDS,
    FileKind,
    get_valid_records,
    validate_lines,
    get_rejected_lines,
)

QUARANTINE = "quarantine"
_REPAIR_METRICS = ("rows_before", "rows_removed", "rows_added", "rows_after")


def repair_warehouse(feed: RawFeed, warehouse: Warehouse) -> DataFrame:
    """Repair the stores and quarantine from all recent files, and return row counts per ``kind`` and ``place``."""
    months, reports = feed.published_months(), []
    for kind in KINDS:
        validated_lines = feed.judged(kind, months)
        store = warehouse.store(kind)
        source_files = validated_lines.select("file_path")
        store_report = repair_store(
            store,
            with_partition_columns(
                get_valid_records(validated_lines, kind), kind, store.partitions
            ),
            source_files,
        )
        quarantine_report = repair_store(
            warehouse.quarantine(kind),
            with_file_month(get_rejected_lines(validated_lines, kind)),
            source_files,
        )
        for report, location in (
            (store_report, format_string("%04d%02d%02d", *BY_DAY)),
            (quarantine_report, lit(QUARANTINE)),
        ):
            reports.append(
                report.select(
                    lit(kind.folder).alias("kind"),
                    location.alias("place"),
                    *_REPAIR_METRICS,
                )
            )
    return (
        reduce(DataFrame.union, reports)
        .groupBy("kind", "place")
        .agg(*sum_columns(*_REPAIR_METRICS))
    )


def repair_line_store(store: Store, lines: DataFrame, kind: FileKind) -> DataFrame:
    """Repair a raw line store partitioned by ``place``, which is the line's date (yyyyMMdd) or ``quarantine``."""
    validated_lines = validate_lines(
        lines.withColumn("original", col("line_text")), kind
    )
    location = when(col("reason").isNull(), substring(kind.date_field, 1, 8)).otherwise(
        QUARANTINE
    )
    expected = materialize(
        validated_lines.select(
            *LINE_ID, col("original").alias("line_text"), location.alias("place")
        ),
        "due-lines",
    )
    return repair_store(store, expected, expected.select("file_path"))


def repair_store(
    store: Store, expected: DataFrame, source_files: DataFrame
) -> DataFrame:
    """Repair a store so its rows from ``source_files`` match ``expected`` exactly, preserving rows from other files.

    Returns row counts per partition, no finer than by day: before, removed, added, and after (re-read from the store).
    """
    spark = store.spark
    partition_cols = list(store.partitions[: len(BY_DAY)])
    for repair_id in filesystem.list_names(spark, _repairs_path(store)):
        _swap_partitions(store, f"{_repairs_path(store)}/{repair_id}")

    actual, expected = conform_to_schema(store.read(), store.schema), conform_to_schema(
        expected, store.schema
    )
    files_in_scope = broadcast_if_small(
        materialize(source_files.distinct().withColumn("covered", lit(True)), "files")
    )
    row_hash = unhex(sha2(to_json(struct("*")), 256)).alias("digest")
    tagged_dfs = (
        df.select(
            *partition_cols, "file_path", row_hash, lit(df is actual).alias("held")
        )
        for df in (actual, expected)
    )
    counts_by_hash = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(*partition_cols, "file_path", "digest")
        .agg(count_if("held").alias("held"), F.max(expr("int(NOT held)")).alias("due"))
    )
    counts_by_file = counts_by_hash.groupBy(*partition_cols, "file_path").agg(
        expr("sum(held) AS held"),
        expr("sum(greatest(held - due, 0)) AS surplus"),
        expr("sum(greatest(due - held, 0)) AS lost"),
    )
    counts_by_partition = (
        counts_by_file.join(files_in_scope, "file_path", "left")
        .groupBy(partition_cols)
        .agg(
            expr("sum(held) AS rows_before"),
            expr("sum(if(covered, surplus, 0)) AS rows_removed"),
            expr("sum(lost) AS rows_added"),
        )
    )
    report = materialize(counts_by_partition, "damage")

    affected_partitions = report.filter("rows_removed + rows_added > 0").select(
        partition_cols
    )
    if partition_values := affected_partitions.collect():
        out_of_scope_rows = conform_to_schema(
            store.read_partitions(partition_values), store.schema
        ).join(files_in_scope, "file_path", "left_anti")
        repaired_rows = expected.join(
            broadcast_if_small(affected_partitions), partition_cols, "left_semi"
        ).unionByName(out_of_scope_rows)
        repair_dir = f"{_repairs_path(store)}/{uuid.uuid4().hex}"
        write_parquet(
            repaired_rows.hint("rebalance", *store.partitions),
            f"{repair_dir}/mended",
            store.partitions,
        )
        write_parquet(affected_partitions, f"{repair_dir}/partitions")
        filesystem.mark(spark, f"{repair_dir}/ready")
        _swap_partitions(store, repair_dir)
    counts_after = materialize(
        store.read().groupBy(partition_cols).agg(count("*").alias("rows_after")),
        "repaired",
    )
    return report.join(counts_after, partition_cols, "left").fillna(0, ["rows_after"])


def _repairs_path(store: Store) -> str:
    return f"{store.path}_repairs"


def _swap_partitions(store: Store, repair_dir: str) -> None:
    """Swap a repair's staged partitions into the store. Each step checks the filesystem, so the swap is resumable."""
    spark = store.spark
    if filesystem.exists(spark, f"{repair_dir}/done") or not filesystem.exists(
        spark, f"{repair_dir}/ready"
    ):
        return
    for name in map(
        store.partition_name, spark.read.parquet(f"{repair_dir}/partitions").collect()
    ):
        live_path = f"{store.path}/{name}"
        backup_path = f"{repair_dir}/backup/{name}"
        staging_path = f"{repair_dir}/mended/{name}"
        if not filesystem.exists(spark, backup_path):
            if filesystem.exists(spark, live_path):
                filesystem.move(spark, live_path, backup_path)
            else:
                filesystem.mark(spark, f"{backup_path}/_absent")
        if filesystem.exists(spark, staging_path):
            filesystem.move(spark, staging_path, live_path)
    filesystem.mark(spark, f"{repair_dir}/done")
