"""Build the trend table: event counts, impact and confidence by state, month and sector.

Only sector events with at least one mention are included. Every row of an event, including duplicates, adds its
impact and mean mention confidence to the sums, while ``event_counts`` counts distinct events.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, lit

from sectorpulse.functions.dates import date_literal, parse_month, parse_year
from sectorpulse.operators.events import (
    SECTOR_EVENT_COLUMNS,
    monthly_facts,
    per_event,
    aggregate_by_group,
    sector_events,
)
from sectorpulse.operators.joins import salted_join
from sectorpulse.operators.mentions import event_confidence, join_event_confidence
from sectorpulse.schemas import EVENT_ID, TREND, TREND_CELL

CELL_KEYS = ["state", "month", "sector"]

# Event columns, besides the id, that the trend table depends on.
TREND_INPUT_COLUMNS = (
    "monthyear",
    "year",
    "actor1code",
    "actor1type1code",
    "goldsteinscale",
    "actor1geo_countrycode",
    "actor1geo_adm1code",
)


def scored_events(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return all sector event rows that have a mention, including duplicates, with their mean mention confidence."""
    return with_confidence(
        sector_events(events).select(*SECTOR_EVENT_COLUMNS), mentions
    ).select(EVENT_ID, "avg_confidence", *SECTOR_EVENT_COLUMNS[1:])


def with_confidence(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Join ``avg_confidence`` to each event row, dropping events with no mentions.

    Both sides grow with the feed, so neither gets a broadcast hint. Spark still broadcasts a side that is under its
    size threshold; otherwise both are shuffled and hot event ids are salted.
    """
    return salted_join(
        events, event_confidence(mentions).drop("mention_count"), EVENT_ID
    )


def group_totals(
    facts: DataFrame, mentions: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the :func:`aggregate_by_group` metrics and ``confidence_sum`` by ``keys`` for events with mentions."""
    confidence_sum = F.sum(col("event_rows") * col("avg_confidence")).alias(
        "confidence_sum"
    )
    return aggregate_by_group(
        join_event_confidence(per_event(facts, keys), mentions),
        keys,
        confidence_sum,
        *extra_aggs
    )


def monthly_totals(
    events: DataFrame, mentions: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compute :func:`group_totals` by ``state``, ``month`` and ``sector``. Most reports build on this."""
    return group_totals(monthly_facts(events), mentions, CELL_KEYS, *extra_aggs)


def yearly_totals(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Compute :func:`group_totals` by ``state``, ``year`` and ``sector``."""
    return group_totals(monthly_facts(events), mentions, ["state", "year", "sector"])


def trend_facts(events: DataFrame) -> DataFrame:
    """Return each sector event's id, ``score`` and trend cell, dropping events with an unparseable year or month."""
    facts = _assign_trend_cells(
        events, year=parse_year("year"), month=parse_month("monthyear")
    )
    return facts.filter(col("year").isNotNull() & col("monthyear").isNotNull())


def sector_trends(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Compute the trend table for all months with exact counts, using each event's own year and month fields."""
    return _aggregate_trends(trend_facts(events), mentions)


def month_trends(events: DataFrame, mentions: DataFrame, month: dt.date) -> DataFrame:
    """Compute the trend rows for one month from events and mentions already filtered for that month."""
    return _aggregate_trends(
        _assign_trend_cells(
            events, year=lit(month.year), month=date_literal(month.replace(day=1))
        ),
        mentions,
    )


def estimated_trends(
    events: DataFrame, mentions: DataFrame, relative_error: float = 0.05
) -> DataFrame:
    """Compute the trend table with ``event_counts`` estimated by HyperLogLog, saving one shuffle of the events."""
    return (
        with_confidence(trend_facts(events), mentions)
        .groupBy(*TREND_CELL)
        .agg(
            approx_count_distinct(EVENT_ID, relative_error).alias("event_counts"),
            F.sum("score").alias("goldsteinscale_norm_sum"),
            F.sum("avg_confidence").alias("confidence_sum"),
        )
    )


def _assign_trend_cells(events: DataFrame, year: Column, month: Column) -> DataFrame:
    with_cell_keys = sector_events(events).withColumns(
        {"year": year, "monthyear": month}
    )
    return with_cell_keys.select(
        EVENT_ID, *TREND_CELL, col("goldsteinscale_norm").alias("score")
    )


def _aggregate_trends(facts: DataFrame, mentions: DataFrame) -> DataFrame:
    return as_trend_rows(group_totals(facts, mentions, list(TREND_CELL)))


def as_trend_rows(totals: DataFrame) -> DataFrame:
    """Rename and select the columns of per-cell totals to match the serving table schema."""
    return totals.withColumnsRenamed(
        {"events": "event_counts", "score_sum": "goldsteinscale_norm_sum"}
    ).select(*TREND)
