"""Upsert into and deduplicate a trend table that was populated by append-only writes."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, rtrim, struct, year

from sectorpulse.functions.dates import date_literal
from sectorpulse.operators.frames import conform_to_schema
from sectorpulse.operators.trends import as_trend_rows, monthly_totals
from sectorpulse.schemas import TREND, TREND_METRICS
from sectorpulse.scratch import materialize
from sectorpulse.sinks.trend_table import TrendTable

_CELL_KEY = ["state", "monthyear", "actor1type1code"]


def compute_trends_since(
    events: DataFrame, mentions: DataFrame, since: dt.date
) -> DataFrame:
    """Compute trends per state, month and sector from the month of ``since`` on, deriving ``year`` from the month."""
    totals = monthly_totals(events, mentions).filter(
        col("month") >= date_literal(since.replace(day=1))
    )
    totals_with_year = totals.withColumn("year", year("month"))
    return as_trend_rows(
        totals_with_year.withColumnsRenamed(
            {"month": "monthyear", "sector": "actor1type1code"}
        )
    )


def upsert_trends(
    existing: DataFrame, updates: DataFrame, table: TrendTable
) -> DataFrame:
    """Upsert ``updates`` into ``existing``, publish the result, and return it with the ``action`` taken per row.

    Each update replaces all existing rows with the same cell key (``updated``) or adds a new key (``inserted``).
    All other rows are ``kept``.
    """
    # A malformed region code can yield a state with a real trailing space, so also match on untrimmed keys.
    existing_keys = (
        existing.select(_CELL_KEY)
        .union(_trim_state_codes(existing).select(_CELL_KEY))
        .distinct()
    )
    tagged_updates = updates.join(
        existing_keys.withColumn("action", lit("updated")), _CELL_KEY, "left"
    ).fillna("inserted", ["action"])
    upserts = materialize(tagged_updates, "fresh-cells")
    unmatched_rows = _trim_state_codes(
        existing.join(upserts, _CELL_KEY, "left_anti")
    ).join(upserts, _CELL_KEY, "left_anti")
    return _publish(
        upserts.unionByName(unmatched_rows.withColumn("action", lit("kept"))).select(
            *TREND, "action"
        ),
        table,
    )


def deduplicate_trends(existing: DataFrame, table: TrendTable) -> DataFrame:
    """Deduplicate by cell key, publish the result, and return it with a ``copies`` count and a ``conflicting`` flag.

    Among duplicates from retried appends, the row with the most events is kept, as it had the most complete input.
    """
    metrics = struct(*TREND_METRICS, "year")
    cell_stats = (
        _trim_state_codes(existing)
        .groupBy(_CELL_KEY)
        .agg(
            F.max(metrics).alias("best"),
            F.min(metrics).alias("worst"),
            count("*").alias("copies"),
        )
    )
    deduplicated = cell_stats.select(
        *_CELL_KEY,
        "best.*",
        "copies",
        (col("best") != col("worst")).alias("conflicting")
    )
    return _publish(deduplicated.select(*TREND, "copies", "conflicting"), table)


def _trim_state_codes(trends: DataFrame) -> DataFrame:
    return conform_to_schema(trends.withColumn("state", rtrim("state")), TREND)


def _publish(trends: DataFrame, table: TrendTable) -> DataFrame:
    # Materialize first, because the input may read from the table being overwritten.
    materialized = materialize(trends, "trend-rows")
    table.publish(materialized)
    return materialized
