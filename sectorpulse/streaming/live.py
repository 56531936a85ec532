"""End-to-end streaming pipeline from feed archives to the trend table."""

from functools import partial

from pyspark.sql import DataFrame

from sectorpulse.plans.warehouse import Warehouse
from sectorpulse.sinks.trend_table import TrendTable
from sectorpulse.sources.records import KINDS, parse_lines
from sectorpulse.streaming import feed
from sectorpulse.streaming.runner import StreamRunner, await_all
from sectorpulse.streaming.trends import start_trends_stream


def run_streaming_pipeline(
    archives: DataFrame,
    warehouse: Warehouse,
    table: TrendTable,
    every: str | None = None,
) -> DataFrame:
    """Land incoming archives, load them into the stores, publish the affected months and return the trend table.

    Trends are computed from the landed files only and overwrite the matching cells of ``table``, so do not pass a
    table that was backfilled from other files. ``every`` is the trigger interval; without it, the streams process
    the available data and stop.
    """
    create_runner = partial(StreamRunner.within, warehouse, every=every)
    landing_stream = feed.land_archive_stream(
        archives, warehouse, create_runner("landing")
    )
    if every is None:
        await_all([landing_stream])
    landing_zone = warehouse.landing()
    load_streams = [
        feed.load(
            landing_zone.stream(kind), kind, warehouse, create_runner(kind.folder)
        )
        for kind in KINDS
    ]
    events, mentions = (parse_lines(landing_zone.stream(kind), kind) for kind in KINDS)
    await_all(
        [
            landing_stream,
            *load_streams,
            start_trends_stream(events, mentions, create_runner("trends"), table),
        ]
    )
    return table.read()
