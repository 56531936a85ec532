"""Forecast event volume and rank business opportunities by state and sector."""

import datetime as dt
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    create_map,
    desc,
    expr,
    lit,
    percent_rank,
    posexplode,
    row_number,
    zeroifnull,
)

from sectorpulse.functions.dates import months_since
from sectorpulse.functions.numbers import parse_number
from sectorpulse.operators.events import monthly_facts, per_event
from sectorpulse.operators.series import SERIES_KEYS, MonthRange
from sectorpulse.operators.trends import CELL_KEYS
from sectorpulse.schemas import EVENT_ID
from sectorpulse.scratch import materialize

# Monthly exponential decay factors for a series' level and a sector's seasonality.
MEMORY, SEASON_MEMORY = 0.9, 0.98
# Pseudocount added to every calendar month to smooth the seasonality of low-volume sectors.
SEASON_PRIOR_EVENTS = 50
# A month below this fraction of the feed's typical volume is treated as partially covered, e.g. by late reports only.
FULL_COVERAGE = 0.5

OPPORTUNITY_WEIGHTS = {"level": 0.3, "growth": 0.3, "tone": 0.25, "stability": 0.15}
# Shrink growth and tone towards zero with a prior of this many neutral events, so that a low-volume series cannot
# rank first by chance.
PRIOR_EVENTS = 10


def forecast_volume(
    totals: DataFrame, last_known: dt.date, horizon: int = 3
) -> DataFrame:
    """Forecast each series' event counts for the months after ``last_known``, alongside the actuals from ``totals``.

    A forecast is the series' level times its sector's seasonal factor, both fitted on all history with exponential
    decay. Most series are too sparse to estimate their own seasonality, so it is pooled over all states and years.
    Data after ``last_known`` never affects a forecast.
    """
    if not 1 <= horizon <= 12:
        raise ValueError(f"The horizon must be from 1 to 12 months, got {horizon}")
    counts = materialize(totals.select(*CELL_KEYS, "events"), "monthly-events")
    history = counts.withColumn("age", -months_since("month", last_known)).filter(
        "age >= 0"
    )
    factors = _compute_sector_factors(
        history.groupBy("sector", "age").sum("events").collect(), horizon
    )
    factor_map = create_map(*(lit(item) for entry in factors.items() for item in entry))
    weighted = history.groupBy(SERIES_KEYS).agg(
        F.sum(col("events") * F.pow(MEMORY, "age")).alias("weighted")
    )
    sector_factors = factor_map.cast("map<string, array<double>>")[col("sector")]
    forecasts = weighted.select(
        "*", posexplode(sector_factors).alias("step", "factor")
    ).select(
        *SERIES_KEYS,
        add_months(lit(last_known), col("step") + 1).alias("month"),
        expr("weighted * factor AS forecast"),
    )
    return forecasts.join(counts, CELL_KEYS, "left").select(
        *SERIES_KEYS, "month", zeroifnull("events").alias("actual_events"), "forecast"
    )


def _compute_sector_factors(
    totals: list[tuple[str, int, int]], horizon: int
) -> dict[str, list[float]]:
    """Compute per-sector multipliers that convert a series' decay-weighted event count into each month's forecast.

    ``totals`` contains (sector, age in months, event count) rows.
    """
    ages = np.arange(max((age + 1 for _, age, _ in totals), default=0))
    counts_by_sector = defaultdict(lambda: np.zeros(len(ages)))
    for sector, age, events in totals:
        counts_by_sector[sector][age] = events
    feed_totals = sum(counts_by_sector.values())
    factors = {}
    for sector, events in counts_by_sector.items():
        coverage = np.minimum(
            feed_totals
            / (FULL_COVERAGE * np.average(feed_totals, weights=feed_totals)),
            1,
        )
        observed, years = (
            np.bincount(ages % 12, values * SEASON_MEMORY**ages, 12)
            for values in (events, coverage)
        )
        monthly_mean = observed.sum() / max(years.sum(), 1)
        seasonal_ratio = (observed + SEASON_PRIOR_EVENTS) / (
            years * monthly_mean + SEASON_PRIOR_EVENTS
        )
        # Shrink the ratio towards 1: it gets half weight with one year of history, and more with each additional year.
        seasonality = 1 + years / (years + 1) * (seasonal_ratio - 1)
        exposure = max((coverage * seasonality[ages % 12] * MEMORY**ages).sum(), 1)
        factors[sector] = (seasonality[::-1][:horizon] / exposure).tolist()
    return factors


def rank_opportunities(
    events: DataFrame,
    mentions: DataFrame,
    sector_lookup: DataFrame,
    state_lookup: DataFrame,
    last_month: dt.date,
    weights: Mapping[str, float] = OPPORTUNITY_WEIGHTS,
) -> DataFrame:
    """Rank the state and sector pairs from the lookup tables that had events in the twelve months up to ``last_month``.

    ``level`` is that year's mean monthly event count and ``growth`` is the year-over-year change. ``tone`` is the mean
    article tone, with events weighted equally. ``stability`` is 1 for constant monthly counts and falls towards 0 as
    they vary. ``score``, from 0 to 100, is the weighted mean of the four percentile ranks; ``position`` is the overall
    rank and ``state_position`` is the rank within the state.
    """
    candidates = (
        _compute_opportunity_signals(events, mentions, last_month)
        .join(state_lookup.withColumnRenamed("state_code", "state"), "state")
        .join(sector_lookup.withColumnRenamed("sector_code", "sector"), "sector")
    )
    # There is at most one row per state and sector in the lookup tables, so unpartitioned windows are safe.
    rank_sum = sum(
        weight * percent_rank().over(Window.orderBy(F.round(name, 9)))
        for name, weight in weights.items()
    )
    sort_order = [F.round("score", 9).desc(), desc("level"), *SERIES_KEYS]
    return candidates.withColumn(
        "score", 100 * rank_sum / sum(weights.values())
    ).select(
        row_number().over(Window.orderBy(*sort_order)).alias("position"),
        row_number()
        .over(Window.partitionBy("state").orderBy(*sort_order))
        .alias("state_position"),
        "state",
        "state_label",
        "sector",
        "sector_label",
        *OPPORTUNITY_WEIGHTS,
        "score",
    )


def _compute_opportunity_signals(
    events: DataFrame, mentions: DataFrame, last_month: dt.date
) -> DataFrame:
    facts = monthly_facts(events).filter(MonthRange.ending(last_month, 24).covers())
    event_tones = mentions.groupBy(EVENT_ID).agg(
        avg(parse_number("mentiondoctone")).alias("tone")
    )
    monthly_stats = (
        per_event(facts, CELL_KEYS)
        .join(event_tones, EVENT_ID)
        .groupBy(CELL_KEYS)
        .agg(
            count("*").cast("double").alias("events"),
            count("tone").alias("toned"),
            F.sum("tone").alias("tone_sum"),
        )
    )
    yearly_stats = (
        monthly_stats.withColumn("recent", MonthRange.ending(last_month, 12).covers())
        .groupBy(SERIES_KEYS)
        .agg(
            expr("sum(if(recent, events, 0)) AS events"),
            expr("sum(if(recent, 0, events)) AS earlier_events"),
            expr("sum(if(recent, events * events, 0)) AS squares"),
            expr("sum(if(recent, toned, 0)) AS toned"),
            expr("sum(if(recent, nvl(tone_sum, 0), 0)) AS tone_sum"),
        )
    )
    return yearly_stats.filter("events > 0").selectExpr(
        *SERIES_KEYS,
        "events / 12 AS level",
        f"(events - earlier_events) / (earlier_events + {PRIOR_EVENTS}) AS growth",
        f"tone_sum / (toned + {PRIOR_EVENTS}) AS tone",
        "events / (events + sqrt(greatest(12 * squares - events * events, 0))) AS stability",
    )
