"""Business-sector trends from a news-event feed."""

import argparse
import datetime as dt
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sectorpulse.catalog import QUERIES
from sectorpulse.functions.dates import previous_month
from sectorpulse.plans import monthly
from sectorpulse.plans.backfill import backfill
from sectorpulse.plans.closing import close_months
from sectorpulse.plans.ingest import ingest
from sectorpulse.plans.loading import compact_mentions, reconcile_month
from sectorpulse.plans.maintenance import (
    compute_trends_since,
    deduplicate_trends,
    upsert_trends,
)
from sectorpulse.plans.repair import repair_warehouse
from sectorpulse.plans.warehouse import Warehouse
from sectorpulse.reports import dashboard
from sectorpulse.session import build_session
from sectorpulse.sinks.jdbc import JdbcTrendTable
from sectorpulse.sinks.trend_table import DEFAULT_TABLE, TrendTable
from sectorpulse.sources.archives import read_archives, stream_archives
from sectorpulse.sources.manifest import read_manifest
from sectorpulse.sources.menus import default_sector_menu, default_state_menu
from sectorpulse.sources.raw_feed import LandedFiles, LineTables, RawFeed
from sectorpulse.sources.records import KINDS
from sectorpulse.streaming.live import run_streaming_pipeline

_PANELS = {"share": dashboard.share_panel, "per-event": dashboard.per_event_panel}
_PARAMETER_PARSERS = {
    dt.date: dt.date.fromisoformat,
    int: int,
    float: float,
    str: str,
    str | None: str,
}
_DATE = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and either write its result to ``--output`` or print the first rows."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df = args.run(build_session(f"sectorpulse {args.command}"), args)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=60)


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract the manifest's event and mention files into the landing folders, from the given month onward."""
    return ingest(*_downloads(spark, args), _warehouse(spark, args), args.date)


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the trend table from all historical and recent files."""
    return backfill(_feed(spark, args), _table(spark, args))


def _load_month(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load one month's files into the stores and publish its trends."""
    return monthly.load_month(
        _feed(spark, args), _warehouse(spark, args), _table(spark, args), args.date
    )


def _catch_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load every incomplete past month that has files, oldest first."""
    return monthly.catch_up(
        _feed(spark, args),
        _warehouse(spark, args),
        _table(spark, args),
        before=_today(),
    )


def _run_month(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one month's pipeline from archives to trend table, retrying failed stages."""
    manifest_df, archives_df = _downloads(spark, args)
    month = args.date or previous_month(_today())
    return monthly.run_scheduled_month(
        manifest_df, archives_df, _warehouse(spark, args), _table(spark, args), month
    )


def _close_months(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish months that have ended and reopen those with late-arriving archives."""
    return close_months(
        *_downloads(spark, args),
        _warehouse(spark, args),
        _table(spark, args),
        args.since,
        args.date,
    )


def _repair_stores(spark: SparkSession, args: Namespace) -> DataFrame:
    """Repair the days in the stores and quarantine that do not match the raw files."""
    return repair_warehouse(_feed(spark, args), _warehouse(spark, args))


def _merge_trends(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recompute trends from the stores, starting at the given month, and upsert them into the trend table."""
    warehouse = _warehouse(spark, args)
    table = _table(spark, args)
    events_df, mentions_df = (
        warehouse.store(kind).read_since(args.since) for kind in KINDS
    )
    return upsert_trends(
        table.read(), compute_trends_since(events_df, mentions_df, args.since), table
    )


def _revise_month(spark: SparkSession, args: Namespace) -> DataFrame:
    """Republish a month to include events and mentions loaded since it was last published."""
    return monthly.revise_month(_warehouse(spark, args), _table(spark, args), args.date)


def _audit_month(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show stored, quarantined, missing and duplicated line counts for each of a month's files."""
    return reconcile_month(_feed(spark, args), _warehouse(spark, args), args.date)


def _follow(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest and load archives as they arrive, keeping the trend table up to date."""
    table = _table(spark, args, default_name="live_trends")
    return run_streaming_pipeline(
        stream_archives(spark, args.archives),
        _warehouse(spark, args),
        table,
        args.every,
    )


def _compact_mentions(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the mention store's minute partitions into daily partitions."""
    return compact_mentions(_warehouse(spark, args), args.month)


def _repair_trends(spark: SparkSession, args: Namespace) -> DataFrame:
    """Deduplicate a trend table written in append mode, keeping one row per key."""
    table = _table(spark, args)
    return deduplicate_trends(table.read(), table)


def _panel(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a dashboard panel."""
    return _PANELS[args.panel](
        _table(spark, args).read(), args.state, args.sector, args.start, args.end
    )


def _menus(spark: SparkSession, _args: Namespace) -> DataFrame:
    """Show the dashboard's default sector and state options."""
    return dashboard.get_menu_entries(
        default_sector_menu(spark), default_state_menu(spark)
    )


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL over the views events, sector_events, mentions, rejected_lines, landing_report and trends."""
    _warehouse(spark, args).create_views()
    _table(spark, args).read().createOrReplaceTempView("trends")
    return spark.sql(args.statement)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a dataset of Parquet tables."""
    query = QUERIES[args.name]
    optional = {
        p.name: p.annotation
        for p in inspect.signature(query).parameters.values()
        if p.default is not p.empty
    }
    params = _settings(args.set)
    if unknown := params.keys() - optional.keys():
        raise SystemExit(
            f"{args.name} has no parameter {', '.join(sorted(unknown))}; it takes {sorted(optional)}"
        )
    return query(
        spark,
        args.data,
        **{
            name: _PARAMETER_PARSERS[optional[name]](text)
            for name, text in params.items()
        },
    )


def _today() -> dt.date:
    return dt.datetime.now(dt.UTC).date()


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, mentions_by_minute=not args.daily_mentions)


def _downloads(spark: SparkSession, args: Namespace) -> tuple[DataFrame, DataFrame]:
    return read_manifest(spark, args.manifest), read_archives(spark, args.archives)


def _feed(spark: SparkSession, args: Namespace) -> RawFeed:
    if args.line_tables:
        return LineTables.read(spark, args.line_tables)
    return (
        LandedFiles(spark, args.files)
        if args.files
        else _warehouse(spark, args).landing()
    )


def _table(
    spark: SparkSession, args: Namespace, default_name: str = DEFAULT_TABLE
) -> TrendTable:
    name = args.table or default_name
    if not args.jdbc_url:
        return _warehouse(spark, args).trend_table(args.database, name)
    lines = (
        args.jdbc_properties.read_text().splitlines() if args.jdbc_properties else []
    )
    return JdbcTrendTable(spark, args.jdbc_url, name, _settings(lines))


def _settings(lines: Iterable[str]) -> dict[str, str]:
    pairs = (
        line.partition("=")
        for line in lines
        if line.strip() and not line.startswith("#")
    )
    return {name.strip(): value.strip() for name, _, value in pairs}


def _parser() -> argparse.ArgumentParser:
    parent_parsers = (argparse.ArgumentParser(add_help=False) for _ in range(7))
    output, warehouse, table, feed, manifest, archives, date = parent_parsers
    output.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output.add_argument(
        "--show", type=int, default=60, metavar="ROWS", help="rows to print otherwise"
    )
    warehouse.add_argument(
        "--warehouse",
        required=True,
        help="shared folder for landed files, stores and tables",
    )
    warehouse.add_argument(
        "--daily-mentions", action="store_true", help="from now on keep mentions by day"
    )
    table.add_argument(
        "--database",
        default="trends",
        help="database of the trend table in Spark's catalog",
    )
    table.add_argument(
        "--table",
        help="name of the trend table (default: sector_trends; live_trends for follow)",
    )
    table.add_argument(
        "--jdbc-url", help="keep the trend table in this database instead"
    )
    table.add_argument(
        "--jdbc-properties",
        type=Path,
        help="file of NAME=VALUE lines, such as user and password",
    )
    source_group = feed.add_mutually_exclusive_group()
    source_group.add_argument(
        "--files",
        help="folder that holds history/ and recent/ (default: the landing folder)",
    )
    source_group.add_argument(
        "--line-tables", help="dataset that holds the raw lines as tables"
    )
    manifest.add_argument(
        "--manifest", required=True, help="the feed's list of published files"
    )
    archives.add_argument(
        "--archives", required=True, help="folder of downloaded zip archives"
    )
    date.add_argument("date", help="any day of the month", **_DATE)

    parser = argparse.ArgumentParser(prog="sectorpulse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, func: Callable, *parents: argparse.ArgumentParser, **kwargs
    ) -> argparse.ArgumentParser:
        summary = func.__doc__
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            parents=[*parents, output],
            **kwargs,
        )
        subparser.set_defaults(run=func)
        return subparser

    add_command("ingest", _ingest, date, manifest, archives, warehouse)
    add_command("backfill", _backfill, feed, warehouse, table)
    add_command("load-month", _load_month, date, feed, warehouse, table)
    add_command("catch-up", _catch_up, feed, warehouse, table)
    run_month = add_command(
        "run-month", _run_month, manifest, archives, warehouse, table
    )
    run_month.add_argument(
        "date",
        nargs="?",
        help="any day of the month (default: the one that ended last)",
        **_DATE,
    )
    close = add_command(
        "close-months", _close_months, manifest, archives, warehouse, table
    )
    close.add_argument(
        "date", nargs="?", help="the day of the run (default: today)", **_DATE
    )
    close.add_argument(
        "--since", required=True, help="the first month to keep up", **_DATE
    )
    add_command("merge-trends", _merge_trends, warehouse, table).add_argument(
        "--since", required=True, **_DATE
    )
    add_command("repair-stores", _repair_stores, feed, warehouse)
    add_command("revise-month", _revise_month, date, warehouse, table)
    add_command("audit-month", _audit_month, date, feed, warehouse)
    follow = add_command("follow", _follow, archives, warehouse, table)
    follow.add_argument(
        "--every", help="interval such as '15 minutes' (default: catch up and end)"
    )
    compact = add_command("compact-mentions", _compact_mentions, warehouse)
    compact.add_argument("--month", help="compact only this month", **_DATE)
    add_command("repair-trends", _repair_trends, warehouse, table)

    panel = add_command("panel", _panel, warehouse, table)
    panel.add_argument("panel", choices=_PANELS)
    panel.add_argument("--state", required=True, help="two-letter code, such as CA")
    panel.add_argument("--sector", required=True, help="three-letter code, such as BUS")
    panel.add_argument("--start", required=True, **_DATE)
    panel.add_argument("--end", required=True, **_DATE)
    add_command("menus", _menus)
    add_command("sql", _sql, warehouse, table).add_argument("statement")

    epilog = "queries:\n" + "\n".join(
        f"  {name}: {query.__doc__}" for name, query in QUERIES.items()
    )
    query = add_command(
        "query",
        _query,
        epilog=epilog,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument("--data", required=True, help="folder that holds the tables")
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    return parser
