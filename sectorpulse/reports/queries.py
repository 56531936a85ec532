"""Entry points that run each report on a dataset."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sectorpulse.operators.series import MonthRange
from sectorpulse.operators.trends import monthly_totals
from sectorpulse.reports import (
    coverage,
    dashboard,
    markets,
    rankings,
    summaries,
    timeseries,
)
from sectorpulse.sources.tables import read_menus, read_news, read_table

PANEL_START = dt.date(2018, 1, 1)
PANEL_END = dt.date(2018, 12, 31)
FIRST_MONTH = dt.date(2019, 1, 1)
LAST_MONTH = dt.date(2020, 12, 1)


def dashboard_sector_share(
    spark: SparkSession,
    data_dir: str,
    state: str = "CA",
    sector: str = "BUS",
    start: dt.date = PANEL_START,
    end: dt.date = PANEL_END,
) -> DataFrame:
    """Return the share panel: a sector's monthly share of its state's impact and confidence."""
    return dashboard.share_panel(
        read_table(spark, data_dir, "published_trends"), state, sector, start, end
    )


def dashboard_per_event(
    spark: SparkSession,
    data_dir: str,
    state: str = "CA",
    sector: str = "BUS",
    start: dt.date = PANEL_START,
    end: dt.date = PANEL_END,
) -> DataFrame:
    """Return the per-event panel: a sector's monthly impact and confidence per event in one state."""
    return dashboard.per_event_panel(
        read_table(spark, data_dir, "published_trends"), state, sector, start, end
    )


def dashboard_menu_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data coverage per menu entry, including codes that have trends but no entry."""
    return dashboard.compute_menu_coverage(
        *read_news(spark, data_dir), *read_menus(spark, data_dir)
    )


def sector_share_all_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the share panel for every state, sector and month."""
    return dashboard.compute_share_metrics(*read_news(spark, data_dir))


def per_event_all_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the per-event panel for every state, sector and month."""
    return dashboard.compute_per_event_metrics(*read_news(spark, data_dir))


def trend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly, national and all-sector subtotals in one table."""
    return summaries.compute_subtotals(*read_news(spark, data_dir))


def sector_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot impact into one column per sector for each state and month."""
    return summaries.sector_pivot(*read_news(spark, data_dir))


def sector_location_quotient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sector's share of a state's events with its national share."""
    return summaries.compute_location_quotients(*read_news(spark, data_dir))


def sector_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cooperative and hostile interactions by state, sector and partner type."""
    return summaries.summarize_interactions(read_table(spark, data_dir, "news_events"))


def sector_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each sector's events into one-degree grid cells."""
    return summaries.aggregate_by_grid_cell(read_table(spark, data_dir, "news_events"))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score quantiles for each sector and month."""
    return summaries.estimate_score_quantiles(
        read_table(spark, data_dir, "news_events")
    )


def sector_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth in event counts."""
    return timeseries.compute_growth(_read_monthly_totals(spark, data_dir))


def sector_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a three-month moving average and a year-to-date count for each series."""
    return timeseries.compute_moving_average(_read_monthly_totals(spark, data_dir))


def sector_series_gap_fill(
    spark: SparkSession,
    data_dir: str,
    first: dt.date = FIRST_MONTH,
    last: dt.date = LAST_MONTH,
) -> DataFrame:
    """Build a gap-filled monthly series for charting every state and sector in the menus."""
    return timeseries.fill_gaps(
        _read_monthly_totals(spark, data_dir),
        *read_menus(spark, data_dir),
        MonthRange(first, last)
    )


def sector_growth_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive monthly growth for each state and sector."""
    return timeseries.find_growth_streaks(_read_monthly_totals(spark, data_dir))


def sector_trend_slope(
    spark: SparkSession,
    data_dir: str,
    first: dt.date = FIRST_MONTH,
    last: dt.date = LAST_MONTH,
) -> DataFrame:
    """Fit a linear trend to each series to identify growing and declining sectors."""
    return timeseries.fit_trend_lines(
        _read_monthly_totals(spark, data_dir), MonthRange(first, last)
    )


def sector_level_shifts(
    spark: SparkSession,
    data_dir: str,
    first: dt.date = FIRST_MONTH,
    last: dt.date = LAST_MONTH,
) -> DataFrame:
    """Detect the month in which a sustained level shift begins for each state and sector."""
    return timeseries.detect_level_shifts(
        _read_monthly_totals(spark, data_dir), MonthRange(first, last)
    )


def sector_correlation(
    spark: SparkSession,
    data_dir: str,
    first: dt.date = FIRST_MONTH,
    last: dt.date = LAST_MONTH,
) -> DataFrame:
    """Compute pairwise correlations between sectors within each state."""
    return timeseries.compute_sector_correlations(
        _read_monthly_totals(spark, data_dir), MonthRange(first, last)
    )


def sector_trend_smoothing(
    spark: SparkSession,
    data_dir: str,
    first: dt.date = FIRST_MONTH,
    last: dt.date = LAST_MONTH,
) -> DataFrame:
    """Estimate each series' level and trend with Holt's exponential smoothing, giving recent months more weight."""
    return timeseries.apply_holt_smoothing(
        _read_monthly_totals(spark, data_dir), MonthRange(first, last)
    )


def sector_daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in daily event volume for each state and sector."""
    return timeseries.detect_daily_spikes(read_table(spark, data_dir, "news_events"))


def top_sectors_per_state(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the top sectors by total impact for each state and year."""
    return rankings.get_top_sectors(*read_news(spark, data_dir), count)


def best_states_per_sector(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top states by mean impact for each sector and year."""
    return rankings.get_top_states(
        *read_news(spark, data_dir), read_table(spark, data_dir, "state_menu"), count
    )


def top_events_per_month(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the most mentioned events per state, sector and month, for chart drill-down."""
    return rankings.get_top_events(*read_news(spark, data_dir), count)


def top_actors_per_sector(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top actors by event count for each state and sector."""
    return rankings.get_top_actors(read_table(spark, data_dir, "news_events"), count)


def sector_actor_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing and returning actors for each state, sector and month."""
    return markets.compute_actor_turnover(read_table(spark, data_dir, "news_events"))


def sector_actor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated events are among actors for each state, sector and year."""
    return markets.compute_actor_concentration(
        read_table(spark, data_dir, "news_events")
    )


def interstate_sector_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize interstate events by state, sector and partner state."""
    return markets.compute_interstate_flows(read_table(spark, data_dir, "news_events"))


def coverage_weighted_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trend cell's mean impact, weighting events by the total confidence of their mentions."""
    return coverage.compute_weighted_impact(*read_news(spark, data_dir))


def top_sources_per_sector(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the top sources by mention count for each sector."""
    return coverage.get_top_sources(*read_news(spark, data_dir), count)


def approx_dominant_sources(
    spark: SparkSession, data_dir: str, min_percent: float = 1.0
) -> DataFrame:
    """Find sources whose share of a month's mentions is large enough to bias its trends."""
    return coverage.find_dominant_sources(
        read_table(spark, data_dir, "news_mentions"), min_percent
    )


def mention_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event-to-mention lag distribution for each sector."""
    return coverage.profile_mention_lag(*read_news(spark, data_dir))


def sector_media_tone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate article tone by state, sector and month."""
    return coverage.compute_media_tone(*read_news(spark, data_dir))


def approx_sector_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct articles cover each sector, by state, by year and overall."""
    return coverage.estimate_sector_reach(*read_news(spark, data_dir))


def _read_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_totals(*read_news(spark, data_dir))
