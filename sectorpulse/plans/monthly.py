"""Monthly load: write raw files to the stores, then publish the month's trends to the serving table.

A month counts only the mentions seen in that same month, so it can be published as soon as it ends. The backfill
and :func:`revise_month` also count later mentions; ``quality.reconciliation.same_month_loss`` reports the
difference.
"""

import datetime as dt
import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame

from sectorpulse.functions.dates import month_prefix
from sectorpulse.operators.trends import month_trends
from sectorpulse.plans.ingest import land_month
from sectorpulse.plans.loading import load_month_files, log_quarantine_counts
from sectorpulse.plans.warehouse import Warehouse
from sectorpulse.scratch import materialize, scratch_scope
from sectorpulse.sinks.trend_table import TrendTable
from sectorpulse.sources.raw_feed import Coverage, RawFeed, published_by, published_in
from sectorpulse.sources.records import EVENTS, MENTIONS

log = logging.getLogger(__name__)

MAX_RETRIES = 3
RETRY_DELAY = dt.timedelta(minutes=5)

_PUBLISHED_MONTHS = "published_months"


def publish_month(
    warehouse: Warehouse,
    table: TrendTable,
    run_date: dt.date,
    own_files_only: bool = False,
) -> None:
    """Compute trends for the month of ``run_date`` from the stores and overwrite that month in the table.

    Records from later months' files are excluded, so a rerun publishes the same metrics regardless of when it runs.
    """
    month = run_date.replace(day=1)
    file_filter = published_in if own_files_only else published_by
    events, mentions = (
        file_filter(warehouse.store(kind).read(month), month)
        for kind in (EVENTS, MENTIONS)
    )
    _replace_month(table, month_trends(events, mentions, month), month)


def load_month(
    feed: RawFeed, warehouse: Warehouse, table: TrendTable, run_date: dt.date
) -> DataFrame:
    """Load the files for the month of ``run_date``, publish its trends and return the table. Idempotent.

    A month without files keeps its published rows and is not marked complete.
    """
    month = run_date.replace(day=1)
    coverage = feed.coverage(month).get(month)
    if coverage:
        load_month_files(feed, warehouse, month)
    _finish_month(warehouse, table, month, coverage)
    return table.read()


def revise_month(
    warehouse: Warehouse, table: TrendTable, run_date: dt.date
) -> DataFrame:
    """Republish a month, including stored mentions from all later months, and return the table."""
    month = run_date.replace(day=1)
    events = warehouse.store(EVENTS).read(month)
    mentions = warehouse.store(MENTIONS).read_since(month)
    _replace_month(table, month_trends(events, mentions, month), month)
    return table.read()


def catch_up(
    feed: RawFeed,
    warehouse: Warehouse,
    table: TrendTable,
    before: dt.date | None = None,
) -> DataFrame:
    """Load all pending months in a single pass, publish them oldest first, and return the table.

    Completion is tracked by the signature of a month's files, so a late-arriving file makes the month pending again.
    Pass today's date as ``before`` to exclude the current month, whose files are still arriving.
    """
    completed_signatures = warehouse.finished(_PUBLISHED_MONTHS)
    cutoff_month = (before or dt.date.max).replace(day=1)
    coverage_by_month = {
        month: coverage
        for month, coverage in feed.coverage().items()
        if month < cutoff_month
    }
    pending_months = [
        month
        for month, coverage in coverage_by_month.items()
        if coverage.signature not in completed_signatures
    ]
    if pending_months:
        log.info("Loading %s", ", ".join(map(month_prefix, pending_months)))
        affected_months = load_month_files(feed, warehouse, *pending_months)
        # Republish these first: they are already marked complete, so nothing else would retry them after a failure.
        for month in sorted(
            affected_months & coverage_by_month.keys() - set(pending_months)
        ):
            publish_month(warehouse, table, month)
    for month in pending_months:
        _finish_month(warehouse, table, month, coverage_by_month[month])
    return table.read()


def run_scheduled_month(
    manifest: DataFrame,
    archives: DataFrame,
    warehouse: Warehouse,
    table: TrendTable,
    run_date: dt.date,
    retry_delay: dt.timedelta = RETRY_DELAY,
) -> DataFrame:
    """Run the land, load and publish stages for one month, and return the trend table.

    Stages run sequentially and each is retried up to three times. After an interruption, the next call resumes at the
    incomplete stage. After a complete run, it starts over and so picks up late-arriving archives.
    """
    month = run_date.replace(day=1)
    landing = warehouse.landing()

    def load() -> None:
        load_month_files(landing, warehouse, month)
        log_quarantine_counts(warehouse, month)

    stages = {
        "land": lambda: land_month(manifest, archives, warehouse, run_date),
        "load": load,
        "publish": lambda: _finish_month(
            warehouse, table, month, landing.coverage(month).get(month)
        ),
    }
    job = f"scheduled_{month_prefix(run_date)}"
    completed_steps = warehouse.finished(job)
    run_number = 1 + sum(step.endswith("-publish") for step in completed_steps)
    for name, stage in stages.items():
        if f"{run_number}-{name}" not in completed_steps:
            _run_with_retries(name, stage, retry_delay)
            warehouse.finish(job, f"{run_number}-{name}")
    return table.read()


def _finish_month(
    warehouse: Warehouse, table: TrendTable, month: dt.date, coverage: Coverage | None
) -> None:
    if coverage is None:
        log.warning(
            "%s has no files; it keeps its published rows and stays unfinished",
            month_prefix(month),
        )
        return
    publish_month(warehouse, table, month)
    warehouse.finish(_PUBLISHED_MONTHS, coverage.signature)


def _replace_month(table: TrendTable, trends: DataFrame, month: dt.date) -> None:
    """Overwrite a month unless ``trends`` is empty, so missing events or mentions never erase published rows."""
    with scratch_scope():
        trends = materialize(trends, "month")
        if trends.isEmpty():
            log.warning(
                "No stored event counts for %s; it keeps its published rows",
                month_prefix(month),
            )
        else:
            table.publish(trends, [month])


def _run_with_retries(
    name: str, stage: Callable[[], object], delay: dt.timedelta
) -> None:
    for retries_left in range(MAX_RETRIES, -1, -1):
        try:
            stage()
            return
        except Exception:
            if not retries_left:
                raise
            log.exception("Stage %s failed; %d retries left", name, retries_left)
            time.sleep(delay.total_seconds())
