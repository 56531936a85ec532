"""Queries for the dashboard's share and per-event panels and its sector and state menus."""

import datetime as dt
from importlib.resources import files

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, rtrim, try_divide, zeroifnull

from sectorpulse.functions.numbers import percent
from sectorpulse.operators.events import monthly_facts, per_event
from sectorpulse.operators.mentions import join_event_confidence
from sectorpulse.operators.trends import CELL_KEYS, monthly_totals
from sectorpulse.schemas import EVENT_ID
from sectorpulse.sinks.trend_table import DEFAULT_TABLE, CatalogTrendTable

PANELS = ("share", "per_event")


def build_panel_sql(panel: str, table: str = DEFAULT_TABLE) -> str:
    """Return a panel's standard SQL query on the trend table, parameterized by state, sector, first_day and last_day."""
    return (
        (files(__package__) / "panels" / f"{panel}.sql")
        .read_text()
        .replace(DEFAULT_TABLE, table)
    )


def run_panel_query(
    table: CatalogTrendTable,
    panel: str,
    state: str,
    sector: str,
    start: dt.date,
    end: dt.date,
) -> DataFrame:
    """Run a panel's SQL query against the published table, as a dashboard would."""
    params = {"state": state, "sector": sector, "first_day": start, "last_day": end}
    return table.spark.sql(build_panel_sql(panel, table.name), args=params)


def share_panel(
    trends: DataFrame, state: str, sector: str, start: dt.date, end: dt.date
) -> DataFrame:
    """Return a sector's monthly percentage of its state's impact and confidence from the trend table, oldest first."""
    shares = _filter_state_trends(trends, state, start, end).withColumns(
        {
            "impact": _percent_of_total("goldsteinscale_norm_sum", "monthyear"),
            "confidence": _percent_of_total("confidence_sum", "monthyear"),
        }
    )
    return _format_panel(shares, sector)


def per_event_panel(
    trends: DataFrame, state: str, sector: str, start: dt.date, end: dt.date
) -> DataFrame:
    """Return a sector's monthly impact and confidence per event from the trend table, oldest first."""
    means = _filter_state_trends(trends, state, start, end).withColumns(
        {
            "impact": try_divide("goldsteinscale_norm_sum", "event_counts"),
            "confidence": try_divide("confidence_sum", "event_counts"),
        }
    )
    return _format_panel(means, sector)


def compute_share_metrics(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Compute the share panel's metrics for every state, month and sector."""
    return monthly_totals(events, mentions).select(
        *CELL_KEYS,
        _percent_of_total("score_sum", "state", "month").alias("impact"),
        _percent_of_total("confidence_sum", "state", "month").alias("confidence"),
    )


def compute_per_event_metrics(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Compute the per-event panel's metrics for every state, month and sector."""
    return monthly_totals(events, mentions).selectExpr(
        *CELL_KEYS,
        "events",
        "score_sum / events AS impact",
        "confidence_sum / events AS confidence",
    )


def get_menu_entries(sector_menu: DataFrame, state_menu: DataFrame) -> DataFrame:
    """Union the sector and state menus into rows of ``menu``, ``code`` and ``label``."""
    sectors = sector_menu.selectExpr(
        "'sector' AS menu", "sector_code AS code", "sector_label AS label"
    )
    return sectors.unionByName(
        state_menu.selectExpr(
            "'state' AS menu", "state_code AS code", "state_label AS label"
        )
    )


def compute_menu_coverage(
    events: DataFrame,
    mentions: DataFrame,
    sector_menu: DataFrame,
    state_menu: DataFrame,
) -> DataFrame:
    """Return the event count and month range per menu entry, including codes that have trends but no entry."""
    event_totals = join_event_confidence(
        per_event(monthly_facts(events), CELL_KEYS), mentions
    )
    unpivoted = event_totals.selectExpr(
        EVENT_ID, "month", "stack(2, 'sector', sector, 'state', state) AS (menu, code)"
    )
    coverage = unpivoted.groupBy("menu", "code").agg(
        count_distinct(EVENT_ID).alias("events"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )
    return (
        get_menu_entries(sector_menu, state_menu)
        .join(coverage, ["menu", "code"], "full")
        .select(
            "menu",
            "code",
            "label",
            col("label").isNotNull().alias("in_menu"),
            zeroifnull("events").alias("events"),
            "first_month",
            "last_month",
        )
    )


def _filter_state_trends(
    trends: DataFrame, state: str, start: dt.date, end: dt.date
) -> DataFrame:
    # Stored states may be space-padded. The prefix filter is redundant, but unlike rtrim it is pushed down to the scan.
    matches_state = col("state").startswith(state) & (rtrim("state") == state)
    return trends.filter(matches_state & col("monthyear").between(start, end))


def _percent_of_total(metric_col: str, *partition_cols: str) -> Column:
    return percent(
        col(metric_col), F.sum(metric_col).over(Window.partitionBy(*partition_cols))
    )


def _format_panel(df: DataFrame, sector: str) -> DataFrame:
    sector_rows = df.filter(col("actor1type1code") == sector)
    return sector_rows.selectExpr(
        "monthyear AS time", "impact", "confidence", "rtrim(state) AS metric"
    ).orderBy("time")
