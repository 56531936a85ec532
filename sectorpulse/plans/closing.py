"""Month-end close: given a run date, publish the completed months whose archives have changed."""

import datetime as dt
import logging

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from sectorpulse.functions.dates import month_prefix, previous_month
from sectorpulse.plans.ingest import land_new_archives
from sectorpulse.plans.loading import load_month_files, log_quarantine_counts
from sectorpulse.plans.monthly import publish_month
from sectorpulse.plans.warehouse import Warehouse
from sectorpulse.sinks.trend_table import TrendTable
from sectorpulse.sources.raw_feed import coverage_by_month

log = logging.getLogger(__name__)

_CLOSED_MONTHS_TABLE = "closed_months"
_OUTCOME_SCHEMA = pa.schema(
    {
        "run_date": pa.date32(),
        "month": pa.date32(),
        "status": pa.string(),
        "archives": pa.int64(),
    }
)


def close_months(
    manifest: DataFrame,
    archives: DataFrame,
    warehouse: Warehouse,
    table: TrendTable,
    first_month: dt.date,
    run_date: dt.date | None = None,
) -> DataFrame:
    """Close each month from ``first_month`` onward that ended before ``run_date`` (UTC, defaults to today).

    Each month is computed from its own archives that are listed in the manifest, readable and fetched before
    ``run_date``. Its status is ``unchanged`` if exactly those archives were already published, ``no_input`` if there
    are none (it keeps its rows and stays open), and ``published`` otherwise.

    Returns each month's ``status``, ``archives``, ``cells`` and sums. Reruns are idempotent.
    """
    run_date = run_date or dt.datetime.now(dt.UTC).date()
    months, month = [], previous_month(run_date)
    while month >= first_month.replace(day=1):
        months.insert(0, month)
        month = previous_month(month)

    fetched = archives.filter(
        col("fetched_at") < dt.datetime.combine(run_date, dt.time(), dt.UTC)
    )
    landed = land_new_archives(
        manifest, fetched, warehouse, first_month, before=run_date
    )
    coverage = coverage_by_month(landed.toDF("file_path"))
    closed_signatures = warehouse.finished(_CLOSED_MONTHS_TABLE)
    changed_months = [
        month
        for month in months
        if month in coverage and coverage[month].signature not in closed_signatures
    ]
    if changed_months:
        load_month_files(warehouse.landing(), warehouse, *changed_months)

    outcomes = []
    for month in months:
        if month in changed_months:
            log_quarantine_counts(warehouse, month)
            publish_month(warehouse, table, month, own_files_only=True)
            warehouse.finish(_CLOSED_MONTHS_TABLE, coverage[month].signature)
        status = (
            "published"
            if month in changed_months
            else "unchanged" if month in coverage else "no_input"
        )
        log.info("%s: %s", month_prefix(month), status)
        archive_count = coverage[month].files if month in coverage else 0
        outcomes.append(
            {
                "run_date": run_date,
                "month": month,
                "status": status,
                "archives": archive_count,
            }
        )

    report = warehouse.spark.createDataFrame(
        pa.Table.from_pylist(outcomes, _OUTCOME_SCHEMA)
    )
    cells = report.join(
        table.read(), expr("month = monthyear AND archives > 0"), "left"
    )
    return cells.groupBy(report.columns).agg(
        count("monthyear").alias("cells"),
        F.sum("goldsteinscale_norm_sum").alias("score_sum"),
        F.sum("confidence_sum").alias("confidence_sum"),
    )
