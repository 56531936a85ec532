"""Extract the archives listed in the manifest into the landing zone."""

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, regexp_replace

from sectorpulse import filesystem
from sectorpulse.functions.dates import month_prefix
from sectorpulse.operators.joins import broadcast_if_small
from sectorpulse.plans.warehouse import Warehouse
from sectorpulse.scratch import materialize
from sectorpulse.sinks.landing import OUTCOME, land_archives
from sectorpulse.sources.manifest import get_listed_archives, select_files
from sectorpulse.sources.raw_feed import RECENT

log = logging.getLogger(__name__)


def ingest(
    manifest: DataFrame, archives: DataFrame, warehouse: Warehouse, start: dt.date
) -> DataFrame:
    """Land every event and mention file listed in the manifest for the month of ``start`` or later.

    Returns one row per file, using its unzipped name. A ``missing`` or ``unreadable`` archive is reported without
    failing the others. A rerun extracts only the files that are absent, incomplete or older than their download.
    """
    archive_name = concat_ws(".", "file_id", "kind", lit("CSV.zip"))
    requested = select_files(manifest, start).select(archive_name.alias("file_name"))
    report = _land_pending_archives(
        requested, archives.filter(col("file_name") >= month_prefix(start)), warehouse
    )
    return report.select(
        _member_name().alias("file_name"),
        "folder",
        "status",
        "byte_count",
        "content_md5",
    )


def land_month(
    manifest: DataFrame, archives: DataFrame, warehouse: Warehouse, month: dt.date
) -> DataFrame:
    """Land the archives that the manifest lists for one month, and return the outcome of each."""
    month_archives = archives.filter(col("file_name").startswith(month_prefix(month)))
    return _land_pending_archives(
        get_listed_archives(manifest, month), month_archives, warehouse
    )


def land_new_archives(
    manifest: DataFrame,
    archives: DataFrame,
    warehouse: Warehouse,
    first_month: dt.date,
    before: dt.date,
) -> DataFrame:
    """Land the pending listed archives in a range of months, and return the names of all landed archives in it."""
    in_range = (col("file_name") >= month_prefix(first_month)) & (
        col("file_name") < month_prefix(before)
    )

    def read_landed_names() -> DataFrame:
        return (
            warehouse.landing_report()
            .read()
            .filter(in_range & (col("status") == "landed"))
            .select("file_name")
        )

    pending = materialize(
        get_listed_archives(manifest)
        .filter(in_range)
        .join(read_landed_names(), "file_name", "left_anti"),
        "wanted",
    )
    _extract_archives(
        pending,
        archives.filter(in_range).join(
            broadcast_if_small(pending), "file_name", "left_semi"
        ),
        warehouse,
    )
    return read_landed_names()


def _land_pending_archives(
    requested: DataFrame, archives: DataFrame, warehouse: Warehouse
) -> DataFrame:
    if not filesystem.exists(warehouse.spark, warehouse.landing_report().path):
        return _extract_archives(requested, archives, warehouse)
    statuses = materialize(
        requested.join(
            _get_up_to_date_outcomes(archives, warehouse), "file_name", "left"
        ),
        "landings",
    )
    pending = statuses.filter("status IS NULL").select("file_name")
    outcomes = _extract_archives(
        pending,
        archives.join(broadcast_if_small(pending), "file_name", "left_semi"),
        warehouse,
    )
    return outcomes.unionByName(statuses.filter("status IS NOT NULL").select(*OUTCOME))


def _get_up_to_date_outcomes(archives: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return previous outcomes whose file matches its recorded size and is newer than the archive's last download."""
    landed = warehouse.landing_report().read().filter(col("status") == "landed")
    with_paths = landed.withColumn(
        "file_path", concat(lit(RECENT), "folder", lit("/"), _member_name())
    )
    latest_downloads = archives.groupBy("file_name").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    complete_files = with_paths.join(
        warehouse.landing().inventory(), ["file_path", "byte_count"]
    )
    return (
        complete_files.join(latest_downloads, "file_name")
        .filter("landed_at > fetched_at")
        .select(*OUTCOME)
    )


def _member_name() -> Column:
    return regexp_replace("file_name", r"\.zip\z", "")


def _extract_archives(
    requested: DataFrame, archives: DataFrame, warehouse: Warehouse
) -> DataFrame:
    outcomes = land_archives(
        requested.join(archives, "file_name", "left"), warehouse.landing().root
    )
    report = warehouse.landing_report().merge(outcomes)
    for status, archive_count in (
        report.filter(col("status") != "landed").groupBy("status").count().collect()
    ):
        log.warning(
            "%d archives are %s; see %s",
            archive_count,
            status,
            warehouse.landing_report().path,
        )
    return report
