"""Entry points for running the batch jobs on a dataset.

Each job writes under ``folder``. Given the same folder again, it resumes or reruns without creating duplicates.
The default is a new folder under ``spark.checkpoint.dir``.
"""

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from sectorpulse import filesystem
from sectorpulse.functions.dates import arrived_before
from sectorpulse.operators.events import (
    SECTOR_EVENT_COLUMNS,
    monthly_facts,
    sector_events,
)
from sectorpulse.operators.mentions import event_confidence
from sectorpulse.plans import loading, maintenance, monthly
from sectorpulse.plans.backfill import backfill
from sectorpulse.plans.closing import close_months
from sectorpulse.plans.incremental import (
    METRICS_SCHEMA,
    IncrementalTrends,
    LatestEvents,
)
from sectorpulse.plans.ingest import ingest
from sectorpulse.plans.repair import repair_line_store
from sectorpulse.plans.warehouse import Warehouse
from sectorpulse.reports.dashboard import PANELS, run_panel_query
from sectorpulse.schemas import STORED_LINE
from sectorpulse.scratch import materialize, resolve_work_folder
from sectorpulse.sinks.parquet import write_parquet
from sectorpulse.sinks.store import Store, with_partition_columns
from sectorpulse.sinks.trend_table import upsert_cells
from sectorpulse.sinks.versioned import VersionedTable
from sectorpulse.sources.raw_feed import (
    RECENT,
    LineTables,
    filter_historical_lines,
    published_in,
    recent_folder,
    filter_by_folder,
)
from sectorpulse.sources.records import EVENTS, KINDS, MENTIONS, FileKind
from sectorpulse.sources.tables import (
    read_downloads,
    read_news,
    read_table,
    with_line_id,
)

RUN_DATE = dt.date(2020, 7, 1)


def feed_ingest(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = RUN_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Unzip the manifest's event and mention files into their landing folders, from the month of ``start`` on."""
    return ingest(
        *read_downloads(spark, data_dir), _create_warehouse(spark, folder), start
    )


def history_backfill(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the trend table from all historical and recent raw lines."""
    return backfill(
        LineTables.read(spark, data_dir),
        _create_warehouse(spark, folder).own_trend_table(),
    )


def monthly_trend_load(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = RUN_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Load one month's raw lines into the stores and publish its trends."""
    warehouse = _create_warehouse(spark, folder)
    return monthly.load_month(
        LineTables.read(spark, data_dir),
        warehouse,
        warehouse.own_trend_table(),
        run_date,
    )


def scheduled_month_run(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = RUN_DATE,
    retry_seconds: int = 5,
    folder: str | None = None,
) -> DataFrame:
    """Run one month's pipeline from the manifest and archives to the trend table, retrying failed stages."""
    manifest, archives = read_downloads(spark, data_dir)
    warehouse = _create_warehouse(spark, folder)
    delay = dt.timedelta(seconds=retry_seconds)
    return monthly.run_scheduled_month(
        manifest, archives, warehouse, warehouse.own_trend_table(), run_date, delay
    )


def monthly_catch_up(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the monthly load for every pending month that has recent files, oldest first."""
    warehouse = _create_warehouse(spark, folder)
    return monthly.catch_up(
        LineTables.read(spark, data_dir), warehouse, warehouse.own_trend_table()
    )


def monthly_trend_revision(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = RUN_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Load all recent files and publish one month's trends, including all late-arriving events and mentions."""
    feed = LineTables.read(spark, data_dir)
    warehouse = _create_daily_warehouse(spark, folder)
    loading.load_events_and_mentions(
        lambda kind: filter_by_folder(feed.lines(kind), RECENT), warehouse
    )
    return monthly.revise_month(warehouse, warehouse.own_trend_table(), run_date)


def load_reconciliation(
    spark: SparkSession,
    data_dir: str,
    run_date: dt.date = RUN_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Load one month's files and report, per file, whether every line was stored or quarantined exactly once."""
    feed = LineTables.read(spark, data_dir)
    warehouse = _create_daily_warehouse(spark, folder)
    loading.load_month_files(feed, warehouse, run_date)
    return loading.reconcile_month(feed, warehouse, run_date)


def malformed_line_quarantine(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Quarantine every invalid raw line with its rejection reason."""
    feed = LineTables.read(spark, data_dir)
    warehouse = _create_warehouse(spark, folder)
    for kind in KINDS:
        loading.quarantine_lines(feed.lines(kind), kind, warehouse)
    return warehouse.rejected_lines()


def event_store_load(
    spark: SparkSession,
    data_dir: str,
    retried_month: dt.date = RUN_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Load all recent event files, retry one month's load, and summarize each day partition."""
    return loading.summarize_partitions(
        _load_and_retry(
            LineTables.read(spark, data_dir),
            EVENTS,
            _create_warehouse(spark, folder),
            retried_month,
        ),
        count_distinct("file_path").alias("source_files"),
        count("goldsteinscale").alias("scored_rows"),
    )


def mention_store_load(
    spark: SparkSession,
    data_dir: str,
    retried_month: dt.date = RUN_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Load all recent mention files, retry one month's load, and summarize each minute partition."""
    store = _load_and_retry(
        LineTables.read(spark, data_dir),
        MENTIONS,
        _create_warehouse(spark, folder),
        retried_month,
    )
    return loading.summarize_partitions(
        store, F.sum("confidence").alias("confidence_total")
    )


def mention_store_compaction(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load all mention files into minute partitions, compact them into day partitions and summarize each day."""
    lines = read_table(spark, data_dir, "mention_lines")
    warehouse = _create_warehouse(spark, folder)
    combined_lines = filter_historical_lines(lines, MENTIONS).unionByName(
        filter_by_folder(lines, recent_folder(MENTIONS))
    )
    loading.load_lines(combined_lines, MENTIONS, warehouse)
    return loading.compact_mentions(warehouse)


def month_sector_events(
    spark: SparkSession,
    data_dir: str,
    year: int = 2020,
    month: int = 7,
    folder: str | None = None,
) -> DataFrame:
    """Write the typed events to day partitions and read back one month's sector events."""
    store = _store_typed_records(
        read_table(spark, data_dir, "news_events"),
        EVENTS,
        _create_daily_warehouse(spark, folder),
    )
    return sector_events(store.read(dt.date(year, month, 1))).select(
        *SECTOR_EVENT_COLUMNS
    )


def month_event_confidence(
    spark: SparkSession,
    data_dir: str,
    year: int = 2020,
    month: int = 7,
    folder: str | None = None,
) -> DataFrame:
    """Write the typed mentions to day partitions and compute each event's average confidence for one month."""
    store = _store_typed_records(
        read_table(spark, data_dir, "news_mentions"),
        MENTIONS,
        _create_daily_warehouse(spark, folder),
    )
    return event_confidence(store.read(dt.date(year, month, 1)))


def trend_table_upsert(
    spark: SparkSession,
    data_dir: str,
    since: dt.date = dt.date(2019, 1, 1),
    folder: str | None = None,
) -> DataFrame:
    """Upsert recomputed months into the published trend table."""
    updates = maintenance.compute_trends_since(*read_news(spark, data_dir), since)
    table = _create_warehouse(spark, folder).own_trend_table()
    existing = (
        table.read()
        if table.exists()
        else read_table(spark, data_dir, "published_trends")
    )
    return maintenance.upsert_trends(existing, updates, table)


def trend_table_repair(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate the published trend table to one row per state, month and sector."""
    published_trends = read_table(spark, data_dir, "published_trends")
    return maintenance.deduplicate_trends(
        published_trends, _create_warehouse(spark, folder).own_trend_table()
    )


def trend_late_arrival_refresh(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = RUN_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Build trends as of ``cutoff``, merge in late-arriving data, and return each cell's metrics before and after."""
    events, mentions = read_news(spark, data_dir)
    early_events, late_events = _split_by_cutoff(
        monthly_facts(events), "dateadded", cutoff
    )
    early_mentions, late_mentions = _split_by_cutoff(
        mentions, "mentiontimedate", cutoff
    )
    key_schema = {"state": "string", "month": "date", "sector": "string"}
    trends = IncrementalTrends(
        spark, f"{resolve_work_folder(spark, folder)}/trends_from_{cutoff}", key_schema
    )

    trends.apply(trends.arrivals(early_events, early_mentions), "early")
    trends.apply(trends.arrivals(late_events, late_mentions), "later")
    previous_trends = trends.read_before("later").withColumnsRenamed(
        {name: f"{name}_before" for name in METRICS_SCHEMA}
    )
    return (
        trends.read()
        .join(previous_trends, list(key_schema), "left")
        .fillna(0, ["events_before"])
    )


def event_latest_upsert(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = RUN_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Upsert the latest version of each event in two batches: arrivals before ``cutoff``, then the rest."""
    latest_events = LatestEvents(
        spark, f"{resolve_work_folder(spark, folder)}/latest_events"
    )
    for batch in _split_by_cutoff(
        read_table(spark, data_dir, "news_events"), "dateadded", cutoff
    ):
        latest_events.upsert(batch)
    return latest_events.read()


def month_end_close(
    spark: SparkSession,
    data_dir: str,
    run_dates: str = "2020-07-01,2020-08-01,2020-08-15,2020-10-01",
    first_month: dt.date = dt.date(2020, 6, 1),
    folder: str | None = None,
) -> DataFrame:
    """Run the month-end close for each run date, reopening months whose archives have changed, and log each run."""
    warehouse = _create_daily_warehouse(spark, folder)
    run_logs = []
    for run_date in map(dt.date.fromisoformat, run_dates.split(",")):
        manifest, archives = read_downloads(spark, data_dir)
        outcome = close_months(
            manifest,
            archives,
            warehouse,
            warehouse.own_trend_table(),
            first_month,
            run_date,
        )
        log_table = VersionedTable(
            spark, f"{warehouse.root}/closing_log", dict(outcome.dtypes)
        )
        run_logs.append(log_table.merge(outcome, label=str(run_date)))
    return reduce(DataFrame.union, run_logs)


def store_repair(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Repair duplicate or missing rows in the stores using the raw lines, and return row counts per partition."""
    root = resolve_work_folder(spark, folder)

    def repair_kind(kind: FileKind) -> DataFrame:
        store = _get_or_create_line_store(
            read_table(spark, data_dir, f"stored_{kind.folder}"),
            f"{root}/lines/{kind.folder}",
        )
        lines = filter_by_folder(LineTables.read(spark, data_dir).lines(kind), RECENT)
        return repair_line_store(store, lines, kind).select(
            lit(kind.folder).alias("kind"), "*"
        )

    return repair_kind(EVENTS).union(repair_kind(MENTIONS))


def trend_dashboard_serving(
    spark: SparkSession,
    data_dir: str,
    state: str = "CA",
    sector: str = "GOV",
    start: dt.date = dt.date(2019, 1, 1),
    end: dt.date = dt.date(2020, 12, 31),
    folder: str | None = None,
) -> DataFrame:
    """Publish the trend table and run both dashboard panel queries against it."""
    table = _create_warehouse(spark, folder).own_trend_table()
    trends = materialize(
        maintenance.compute_trends_since(*read_news(spark, data_dir), dt.date.min),
        "cells",
    )
    table.publish(upsert_cells(trends, table.read()))

    def query_panel(panel: str) -> DataFrame:
        return run_panel_query(table, panel, state, sector, start, end).select(
            lit(panel).alias("panel"), "*"
        )

    return reduce(DataFrame.union, map(query_panel, PANELS))


def _create_warehouse(spark: SparkSession, folder: str | None) -> Warehouse:
    return Warehouse(spark, resolve_work_folder(spark, folder))


def _create_daily_warehouse(spark: SparkSession, folder: str | None) -> Warehouse:
    return Warehouse(
        spark, resolve_work_folder(spark, folder), mentions_by_minute=False
    )


def _get_or_create_line_store(rows: DataFrame, path: str) -> Store:
    """Return a line store partitioned by ``place``, initializing it with ``rows`` only if it does not exist."""
    spark = rows.sparkSession
    if not filesystem.exists(spark, path):
        staging_path = f"{path}_import_{uuid.uuid4().hex}"
        write_parquet(rows.hint("rebalance", "place"), staging_path, ["place"])
        filesystem.move(spark, staging_path, path)
    return Store(spark, path, STORED_LINE, ["place"])


def _load_and_retry(
    feed: LineTables, kind: FileKind, warehouse: Warehouse, retried_month: dt.date
) -> Store:
    lines = filter_by_folder(feed.lines(kind), recent_folder(kind))
    loading.load_lines(lines, kind, warehouse)
    loading.load_lines(published_in(lines, retried_month), kind, warehouse)
    return warehouse.store(kind)


def _store_typed_records(
    records: DataFrame, kind: FileKind, warehouse: Warehouse
) -> Store:
    store = warehouse.store(kind)
    store.add(with_partition_columns(with_line_id(records), kind, store.partitions))
    return store


def _split_by_cutoff(
    rows: DataFrame, arrival_col: str, cutoff: dt.date
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that arrived before ``cutoff`` and the rest, including rows with unknown arrival times."""
    is_early = arrived_before(arrival_col, cutoff)
    return rows.filter(is_early), rows.filter(~is_early)
