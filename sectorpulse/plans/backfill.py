"""Backfill the trend table from all raw files."""

from pyspark.sql import DataFrame

from sectorpulse.operators.trends import sector_trends
from sectorpulse.scratch import materialize
from sectorpulse.sinks.trend_table import (
    TrendTable,
    in_months,
    get_distinct_months,
    upsert_cells,
)
from sectorpulse.sources.raw_feed import RawFeed
from sectorpulse.sources.records import EVENTS, MENTIONS, parse_lines


def backfill(feed: RawFeed, table: TrendTable) -> DataFrame:
    """Compute trends from all historical and recent files, publish them and return the table.

    All mentions of an event are included, however late they arrive. Months with source files are overwritten, so
    reruns are idempotent. A month without source files is derived only from late-arriving events, so its published
    rows are preserved and only missing cells are inserted.
    """
    events = parse_lines(feed.everything(EVENTS), EVENTS)
    mentions = parse_lines(feed.everything(MENTIONS), MENTIONS)
    cells = materialize(sector_trends(events, mentions), "backfill")
    months = get_distinct_months(cells)
    months_without_files = set(months) - set(feed.months_with_files())
    table.publish(
        upsert_cells(table.read().filter(in_months(months_without_files)), cells),
        months,
    )
    return table.read()
